"""The hashed whitelist anti-join against the rule as written (brute force)."""

import random

from brute import whitelisted
from ctsentry.operators import whitelist

# Made-up legitimate domains.
LEGIT = ["kestrelpay.com", "kestrelpay.fr", "mon.banqueverany", "sg.example", "a.b.c.example"]


def _names():
    random.seed(3)
    labels = ["kestrelpay", "com", "fr", "mon", "banqueverany", "sg", "example", "a", "b", "c",
              "login", "evil", "xkestrelpay"]
    out = ["kestrelpay.com", "login.kestrelpay.com", "kestrelpay.com.evil.io", "xkestrelpay.com",
           "b.c.example", "x.a.b.c.example", "sg.example", "ksg.example", "", "com"]
    for _ in range(400):
        out.append(".".join(random.choice(labels) for _ in range(random.randint(1, 5))))
    return out


def test_anti_join_and_hits_match_the_rule(spark):
    names = _names()
    rows = spark.createDataFrame([(f"{i}", n) for i, n in enumerate(names)],
                                 "cert_sha256 string, domain string")
    legit = spark.createDataFrame([("Brand", d) for d in LEGIT],
                                  "brand_name string, legit_domain string")
    kept = {r.cert_sha256 for r in whitelist.drop_whitelisted(rows, legit).collect()}
    assert kept == {f"{i}" for i, n in enumerate(names) if not whitelisted(n, LEGIT)}
    hits = {r.legit_domain: (r.suppressed, r.domains)
            for r in whitelist.whitelist_hits(rows, legit).collect()}
    for entry in LEGIT:
        matched = [n for n in names if whitelisted(n, [entry])]
        assert hits[entry] == (len(matched), len(set(matched)))


def test_null_domain_is_kept(spark):
    rows = spark.createDataFrame([("1", None)], "cert_sha256 string, domain string")
    legit = spark.createDataFrame([("Brand", "x.example")], "brand_name string, legit_domain string")
    assert whitelist.drop_whitelisted(rows, legit).count() == 1
