"""Decoding CT entries: made-up certificates round-trip through leaf and DER parsing."""

import hashlib

from pyspark.sql import functions as F

from certs import certificate, leaf
from ctsentry.operators import prefilter

LOG = "https://ct.made-up.example/log/"
ISSUER = [("2.5.4.6", "FR"), ("2.5.4.10", "Made-up Trust SAS"), ("2.5.4.3", "Made-up CA 1")]
ISSUER_NO_O = [("2.5.4.6", "US"), ("2.5.4.3", "Free, Issuing CA")]


def _entries(spark):
    certs = [
        ("login.kestre1pay.com", ["login.kestre1pay.com", "Www.Kestre1pay.COM"], ISSUER, False),
        (None, ["plain.example", "kestrelpay-secure.example", "other.example"], ISSUER, True),
        ("nodot", None, ISSUER_NO_O, False),
        ("late.example", ["late.example"], ISSUER, True),
    ]
    rows, expected = [], {}
    for i, (cn, sans, issuer, pre) in enumerate(certs):
        nb = 1782888745 + i if cn != "late.example" else 2556144000
        der = certificate(cn, sans, issuer, nb, nb + 7776000)
        leaf_input, extra = leaf(der, 1782891304156 + i, pre)
        rows.append((LOG, i, leaf_input, extra))
        expected[i] = (der, cn, sans, nb)
    good_der = expected[0][0]
    truncated_leaf, truncated_extra = leaf(good_der[:-5], 1, False)
    rows.append((LOG, 10, truncated_leaf, truncated_extra))
    rows.append((LOG, 11, "!!! not base64 !!!", None))
    rows.append((LOG, 12, leaf(good_der, 1, True)[0], None))
    df = spark.createDataFrame(rows, "log_url string, entry_index bigint, leaf_input string, "
                               "extra_data string")
    return df, expected


def test_fuzzy_prefilter(spark):
    df = spark.createDataFrame([("kestrlpay.com",), ("k3strelpy.io",), ("kestrelpay",),
                                ("abcdefgh.com",)], "n string")
    got = [r.v for r in df.select(prefilter.passes_fuzzy(F.col("n"), ["kestrelpay", "sg"])
                                  .alias("v")).collect()]
    assert got == [True, True, True, False]
