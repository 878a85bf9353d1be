"""Registrable names under a list of public suffixes.

A suffix rule of k labels matches a name by its last k labels. So all rules of one
shape, the same number of labels with wildcards in the same places, are one hash join
on these labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry.functions import text
from ctsentry.operators.scoring import SCORING_CTES
from ctsentry.operators.silver import SILVER_CTES


def with_registrable_label(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Adds ``public_suffix`` and takes ``registered_sld`` and ``sld_norm`` from the label before it.

    ``suffixes`` holds rules like ``co.uk``, ``*.top`` and the exception ``!fintaro.top``. The
    longest rule counts, an exception before all others, and the last label if none matches.
    """
    pattern = F.split(F.ltrim("suffix", F.lit("!")), r"\.", -1)
    rules = suffixes.filter(F.col("suffix").isNotNull()).select(
        F.array_join(pattern, ".").alias("pattern"),
        F.startswith("suffix", F.lit("!")).alias("exception"),
        F.transform(pattern, lambda label: label == "*").alias("shape")).distinct()
    found = rows.withColumn("_labels", F.split("domain", r"\.", -1)).withColumns(
        {"_plain": F.lit(0), "_exception": F.lit(0)})
    for at, shape in enumerate(r["shape"] for r in rules.select("shape").distinct().collect()):
        size = len(shape)
        key = F.concat_ws(".", *[F.lit("*") if any_label else
                                 F.get("_labels", F.size("_labels") - (size - i))
                                 for i, any_label in enumerate(shape)])
        side = (rules.filter(F.col("shape") == F.lit(shape)).groupBy("pattern")
                     .agg(F.bool_or("exception").alias(f"_e{at}"),
                          F.bool_or(~F.col("exception")).alias(f"_p{at}"))
                     .withColumnRenamed("pattern", f"_k{at}"))
        found = found.join(side, (F.size("_labels") >= size) & (key == F.col(f"_k{at}")), "left")
        found = found.withColumns({
            "_plain": F.greatest("_plain", F.when(F.col(f"_p{at}"), size)),
            "_exception": F.greatest("_exception", F.when(F.col(f"_e{at}"), size)),
        }).drop(f"_k{at}", f"_e{at}", f"_p{at}")
    labels = F.when(F.col("_exception") > 0, F.col("_exception") - 1).otherwise(
        F.greatest("_plain", F.lit(1)))
    before = F.size("_labels") - labels
    return (found.withColumn("public_suffix", F.array_join(F.slice("_labels", before + 1, labels), "."))
                 .withColumn("registered_sld", F.when(F.col("domain").isNotNull(), F.coalesce(
                     F.get("_labels", before - 1), F.lit(""))))
                 .withColumn("sld_norm", text.homoglyph_fold(F.col("registered_sld")))
                 .drop("_labels", "_plain", "_exception"))


# Reference SQL (DuckDB).
SUFFIX_CTES = """
suffix_rules AS (
  SELECT string_split(ltrim(suffix, '!'), '.') AS rule, starts_with(suffix, '!') AS exception
  FROM public_suffixes
),
suffix_sizes AS (
  SELECT domain, labels,
         coalesce(max(CASE WHEN exception THEN len(rule) - 1 END),
                  max(CASE WHEN NOT exception THEN len(rule) END), 1) AS size
  FROM (SELECT DISTINCT domain, string_split(domain, '.') AS labels FROM silver_rows)
  LEFT JOIN suffix_rules ON len(labels) >= len(rule) AND len(list_filter(
    range(1, len(rule) + 1),
    lambda i: rule[i] = '*' OR rule[i] = labels[len(labels) - len(rule) + i])) = len(rule)
  GROUP BY domain, labels
),
suffix_rows AS (
  SELECT s.* REPLACE (label AS registered_sld,
                      replace(translate(label, '0134578', 'oleastb'), 'rn', 'm') AS sld_norm),
         public_suffix
  FROM silver_rows s JOIN (
    SELECT domain, array_to_string(labels[len(labels) - size + 1:], '.') AS public_suffix,
           CASE WHEN len(labels) > size THEN labels[len(labels) - size] ELSE '' END AS label
    FROM suffix_sizes) USING (domain)
)"""

_SCORED = SCORING_CTES.removeprefix(SILVER_CTES).replace("FROM silver_rows", "FROM suffix_rows")

SUFFIX_AWARE_ALERTS_SQL = f"""WITH {SILVER_CTES},{SUFFIX_CTES}{_SCORED}
SELECT domain, brand_name, cert_sha256, public_suffix, registered_sld, edit_dist, jw_sim,
       attack_type, threat_score, severity
FROM alert_rows
JOIN (SELECT DISTINCT domain, public_suffix, registered_sld FROM suffix_rows) USING (domain)"""
