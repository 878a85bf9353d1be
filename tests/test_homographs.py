"""Foreign twins of letters, accents and punycode."""

from ctsentry import schemas
from ctsentry.operators import homographs

# Made-up names for the test.
TWIN = "fіntаro.com"  # Cyrillic i and a
NAMES = [(TWIN, "1", None), (TWIN, None, None), (TWIN, "2", None), ("fíntàro-pay.net", "3", None),
         ("xn--" + "fínt-aro".encode("punycode").decode() + ".org", "4", None),
         ("fintaro.com", "5", None), ("xn--fintaro-.com", "6", None), ("xn--é.com", "7", None),
         ("xn--99999999.com", "8", None), ("fintaro.аpp", "9", None), (None, "1", None)]


def test_names_that_only_look_like_a_brand(spark):
    kept = spark.createDataFrame(NAMES, "domain string, cert_sha256 string, seen_at timestamp_ntz")
    brands = spark.createDataFrame([("Fintaro", "fintaro", [], []), ("Lumio", "lumio", [], [])],
                                   schemas.BRANDS)
    found = {r.domain: r for r in homographs.homograph_alerts(kept, brands).collect()}
    assert set(found) == {TWIN, "fíntàro-pay.net", NAMES[4][0]}
    assert (found[TWIN].skeleton, found[TWIN].certificates) == ("fintaro.com", 2)
    assert found[NAMES[4][0]].unicode_domain == "fínt-aro.org"
    assert homographs.homograph_alerts(kept.limit(0), brands).count() == 0


def test_labels_that_do_not_decode_stay():
    assert homographs.decode_label("xn--99999999999999") == "xn--99999999999999"
    assert homographs.decode_label("plain") == "plain"
    assert homographs.decode_label("xn--mnchen-3ya") == "münchen"
