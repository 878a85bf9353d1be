"""The whitelist of legitimate brand domains and its anti-join.

A name is whitelisted when it equals an entry or ends with '.' plus an entry.
For an entry of k labels that is the same as "the last k labels of the name
equal the entry", so the theta join becomes one equi-join per distinct label
count, which Spark broadcasts or shuffles by the size of the whitelist, never a
nested loop over names times entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry.operators.silver import SILVER_CTES


def legit_domains(brands: DataFrame) -> DataFrame:
    """One row per element of each brand's ``legit_domains``: (brand_name, legit_domain)."""
    return brands.select("brand_name", F.explode("legit_domains").alias("legit_domain"))


def _label_count(c):
    return F.size(F.split(c, r"\.", -1))


def _suffix(domain, k: int):
    return F.substring_index(domain, ".", -k)


def _entries_by_label_count(legit: DataFrame) -> tuple[DataFrame, list[int]]:
    """Whitelist entries with their label count, and the counts that occur (127 at most)."""
    entries = (legit.select("legit_domain").filter(F.col("legit_domain").isNotNull())
                    .distinct()
                    .withColumn("_k", _label_count(F.col("legit_domain"))))
    return entries, sorted(r["_k"] for r in entries.select("_k").distinct().collect())


def drop_whitelisted(rows: DataFrame, legit: DataFrame) -> DataFrame:
    """Remove rows whose ``domain`` is a whitelist entry or a subdomain of one.

    The whitelist applies across brands: one hash anti-join per label count.
    """
    entries, ks = _entries_by_label_count(legit)
    kept = rows
    for k in ks:
        side = entries.filter(F.col("_k") == k).select(F.col("legit_domain").alias(f"_wl{k}"))
        kept = kept.join(side, _suffix(kept["domain"], k) == side[f"_wl{k}"], "left_anti")
    return kept


def flag_whitelisted(rows: DataFrame, legit: DataFrame) -> DataFrame:
    """Adds ``whitelisted``: whether ``domain`` is a whitelist entry or a subdomain of one."""
    entries, ks = _entries_by_label_count(legit)
    flagged = rows.withColumn("whitelisted", F.lit(False))
    for k in ks:
        side = entries.filter(F.col("_k") == k).select(F.col("legit_domain").alias(f"_wl{k}"))
        flagged = (flagged.join(side, _suffix(F.col("domain"), k) == F.col(f"_wl{k}"), "left")
                          .withColumn("whitelisted", F.col("whitelisted")
                                      | F.col(f"_wl{k}").isNotNull())
                          .drop(f"_wl{k}"))
    return flagged


def whitelist_hits(rows: DataFrame, legit: DataFrame) -> DataFrame:
    """For each whitelist row, how many silver rows (and distinct domains) it suppresses."""
    entries = legit.select("brand_name", "legit_domain").distinct()
    labelled = entries.withColumn("_k", _label_count(F.col("legit_domain")))
    _, ks = _entries_by_label_count(legit)
    names = rows.select("domain").filter(F.col("domain").isNotNull())
    matches = []
    for k in ks:
        side = labelled.filter(F.col("_k") == k).drop("_k")
        keyed = names.select("domain", _suffix(F.col("domain"), k).alias("_suffix"))
        matches.append(keyed.join(side, keyed["_suffix"] == side["legit_domain"])
                            .select("brand_name", "legit_domain", "domain"))
    if matches:
        hit = reduce(DataFrame.unionAll, matches)
        counts = hit.groupBy("brand_name", "legit_domain").agg(
            F.count(F.lit(1)).alias("suppressed"),
            F.countDistinct("domain").alias("domains"))
    else:
        counts = entries.limit(0).select(
            "brand_name", "legit_domain",
            F.lit(0).cast("bigint").alias("suppressed"), F.lit(0).cast("bigint").alias("domains"))
    return (entries.join(counts, ["brand_name", "legit_domain"], "left")
                   .select("brand_name", "legit_domain",
                           F.coalesce("suppressed", F.lit(0)).cast("bigint").alias("suppressed"),
                           F.coalesce("domains", F.lit(0)).cast("bigint").alias("domains")))


# Reference SQL (DuckDB): the theta form of the anti-join, as the rule reads.
LEGIT_CTES = """
legit AS (SELECT brand_name, unnest(legit_domains) AS legit_domain FROM brands),
kept_rows AS (
  SELECT s.* FROM silver_rows s
  WHERE NOT EXISTS (SELECT 1 FROM legit l
                    WHERE s.domain = l.legit_domain OR ends_with(s.domain, '.' || l.legit_domain))
)"""

LEGIT_DOMAINS_SQL = "SELECT brand_name, unnest(legit_domains) AS legit_domain FROM brands"


def _with_silver(body: str) -> str:
    return f"WITH {SILVER_CTES},{LEGIT_CTES}\n{body}"


KEPT_SILVER_SQL = _with_silver("SELECT * FROM kept_rows")

WHITELIST_HITS_SQL = _with_silver("""
SELECT e.brand_name, e.legit_domain,
       count(s.domain) AS suppressed, count(DISTINCT s.domain) AS domains
FROM (SELECT DISTINCT brand_name, legit_domain FROM legit) e
LEFT JOIN silver_rows s
  ON s.domain = e.legit_domain OR ends_with(s.domain, '.' || e.legit_domain)
GROUP BY e.brand_name, e.legit_domain""")
