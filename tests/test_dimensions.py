"""Reference data of any length go through the same plan."""

import random
import re

from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.functions import text
from ctsentry.operators import prefilter, scoring
from test_scoring import _silver_frame


def made_up(n, seed):
    made = random.Random(seed)
    return ["".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(n)]


def test_twenty_thousand_brands_terms_and_tokens(spark):
    tokens, terms = made_up(20_000, 1), made_up(20_000, 2)
    brands = spark.createDataFrame([(t, t, [], [t]) for t in tokens], schemas.BRANDS)
    names = [f"{terms[5]}.{tokens[19_999]}.com", f"{tokens[7][:-1]}.{terms[19_998]}.net", "plain.org"]
    rows = _silver_frame(spark, names)
    alerts = scoring.alerts(rows, brands, spark.createDataFrame([(t,) for t in terms],
                                                                schemas.COMBO_TERMS))
    assert [(r.domain, r.brand_name) for r in alerts.collect()] == [(names[0], tokens[19_999])]
    found = prefilter.token_list(brands)
    passed = rows.select("domain", prefilter.passes(F.col("domain"), found).alias("ok")).collect()
    assert {r.domain: r.ok for r in passed} == dict(zip(names, [True, False, False]))
    assert scoring.brand_pairs(rows, brands).count() == 60_000


def test_any_of_many_literals(spark):
    values = ["login", "log", "a.b", "x+y", "é", "secure", "sec-", "\\d", "(", "zz z"]
    texts = ["a.b", "axb", "x+y", "xxy", "blog", "lo", "é", "e", "se", "sec-u", "5", "\\d", "f(", "zz z", ""]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in frame.select(text.contains_any(F.col("t"), values).alias("v")).collect()]
    assert got == [any(v in t for v in values) for t in texts]
    assert re.fullmatch(text.literal_alternation(["ab", "ac"]), "ac")
    assert frame.select(text.contains_any(F.col("t"), ["", "x"]).alias("v")).filter("v").count() == 15
