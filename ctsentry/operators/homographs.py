"""Names that look like a brand because of foreign letters or accents.

Only names with a letter outside ASCII or a punycode label can be such, so all others
leave before anything is decoded, and each name is decoded once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry.operators.scoring import brand_pairs
from ctsentry.session import pickle_by_value

# Cyrillic letters and the Latin ones they look like, position by position.
CYRILLIC = "аеорсхуі"
LATIN = "aeopcxyi"


def decode_label(label: str) -> str:
    """A label in Unicode; one that is not valid punycode stays as it is."""
    if not label.startswith("xn--"):
        return label
    try:
        found = label[4:].encode("ascii").decode("punycode")
        found.encode("utf-8")
        return found
    except (UnicodeError, ValueError, OverflowError):
        return label


def skeleton(name: str) -> str:
    """What a name looks like: lower case without accents, hyphens and foreign twins of letters."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower())
                    if unicodedata.category(c) != "Mn")
    return plain.translate(str.maketrans(CYRILLIC, LATIN)).replace("-", "")


def homograph_alerts(kept: DataFrame, brands: DataFrame) -> DataFrame:
    """Names of ``kept`` whose looks contain a brand's token although they do not spell it."""
    names = (kept.filter(F.col("domain").rlike(r"[^\x00-\x7F]|(^|\.)xn--"))
                 .groupBy("domain").agg(F.min("seen_at").alias("first_seen"),
                                        F.countDistinct("cert_sha256").alias("certificates")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shown = [".".join(map(decode_label, name.split(".")))
                     for name in batch.column("domain").to_pylist()]
            yield (batch.append_column("unicode_domain", pa.array(shown, pa.string()))
                        .append_column("skeleton", pa.array(map(skeleton, shown), pa.string())))

    pickle_by_value(__name__)
    seen = names.mapInArrow(run, "domain string, first_seen timestamp_ntz, certificates long, "
                                 "unicode_domain string, skeleton string")
    spelled = F.replace("domain", F.lit("-"), F.lit(""))
    return (brand_pairs(seen, brands)
            .filter(F.contains("skeleton", "brand_token") & ~F.contains(spelled, F.col("brand_token")))
            .select("domain", "brand_name", "unicode_domain", "skeleton", "first_seen",
                    "certificates"))
