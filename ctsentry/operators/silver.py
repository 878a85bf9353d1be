"""Raw certificate messages to the SILVER domain table.

RAW keeps each staged JSON line whole as a VARIANT. SILVER has one typed row
per certificate and name: the name is lower-cased and split into stored
domain, wildcard flag, main label and top-level label, the main label is
folded against digit look-alikes, and sightings are deduplicated by
``(cert_sha256, domain)`` within one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.functions import text
from ctsentry.functions.once import bound, computed_once
from ctsentry.functions.ranking import first_per_key
from ctsentry.functions.timeconv import epoch_seconds_to_ntz, utc_now_ntz

# Paths inside a certificate message (case-sensitive).
SHA256_PATH = "$.data.leaf_cert.sha256"
ISSUER_O_PATH = "$.data.leaf_cert.issuer.O"
NOT_BEFORE_PATH = "$.data.leaf_cert.not_before"
NOT_AFTER_PATH = "$.data.leaf_cert.not_after"
SEEN_PATH = "$.data.seen"
LOG_NAME_PATH = "$.data.source.name"
DOMAINS_PATH = "$.data.leaf_cert.all_domains"


def parse_line(line: Column) -> Column:
    """A staged line as a VARIANT; null unless it is exactly one JSON value.

    The parser ignores what follows a complete value. So the line is parsed as the first
    element of a list whose second is the line's own digest: text that ends the list early
    would have to hold that digest. A key that repeats keeps its last value.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.sha2(line, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')))
    return bound(listed, lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == digest,
        F.variant_get(both, "$[0]", "variant")))


def raw_load(lines: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Staged lines (``file_name``, ``line``) to RAW rows ``(v, file_name, loaded_at)``.

    Every valid JSON value is kept whole, whatever it holds; invalid lines are
    skipped without failing the load.
    """
    stamp = loaded_at if loaded_at is not None else utc_now_ntz()
    return (computed_once(lines, {"v": parse_line(F.col("line"))})
                 .filter(F.col("v").isNotNull())
                 .select("v", "file_name", stamp.alias("loaded_at")))


def variant_string(v: Column, path: str) -> Column:
    """The string at ``path``; null when absent, null, or not a string."""
    return bound(F.variant_get(v, path, "variant"), lambda node: F.when(
        F.schema_of_variant(node) == "STRING", F.variant_get(node, "$", "string")))


def variant_epoch_seconds(v: Column, path: str) -> Column:
    """A JSON number at ``path`` rounded half up to whole seconds, as a UTC
    TIMESTAMP_NTZ; null when absent or not a number."""
    def seconds(node: Column) -> Column:
        kind = F.schema_of_variant(node)
        numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | \
            kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(node, "$", "decimal(38,0)"))

    return epoch_seconds_to_ntz(bound(F.variant_get(v, path, "variant"), seconds))


def extract_fields(raw: DataFrame) -> DataFrame:
    """Typed certificate fields read by path from each RAW row."""
    v = F.col("v")
    return raw.select(
        "file_name",
        variant_string(v, SHA256_PATH).alias("cert_sha256"),
        variant_string(v, ISSUER_O_PATH).alias("issuer"),
        variant_epoch_seconds(v, NOT_BEFORE_PATH).alias("not_before"),
        variant_epoch_seconds(v, NOT_AFTER_PATH).alias("not_after"),
        variant_epoch_seconds(v, SEEN_PATH).alias("seen_at"),
        variant_string(v, LOG_NAME_PATH).alias("ct_log"),
    )


def _domain_array(v: Column) -> Column:
    return bound(F.variant_get(v, DOMAINS_PATH, "variant"), lambda node: F.when(
        F.schema_of_variant(node).startswith("ARRAY"),
        F.try_variant_get(node, "$", "array<string>")))


def explode_domains(raw: DataFrame) -> DataFrame:
    """One row per element of ``all_domains``, lower-cased, with the message's fields.

    The certificate fields are typed once per message before the explode.
    """
    fields = raw.select(
        "file_name",
        variant_string(F.col("v"), SHA256_PATH).alias("cert_sha256"),
        variant_string(F.col("v"), ISSUER_O_PATH).alias("issuer"),
        variant_epoch_seconds(F.col("v"), NOT_BEFORE_PATH).alias("not_before"),
        variant_epoch_seconds(F.col("v"), NOT_AFTER_PATH).alias("not_after"),
        variant_epoch_seconds(F.col("v"), SEEN_PATH).alias("seen_at"),
        variant_string(F.col("v"), LOG_NAME_PATH).alias("ct_log"),
        _domain_array(F.col("v")).alias("_names"),
    )
    # posexplode_outer keeps Catalyst from copying the JSON parse into an
    # inferred "array not empty" filter; a null position marks a message
    # without names, while a null element of a real array is kept.
    return (fields.select("*", F.posexplode_outer("_names").alias("_pos", "_name"))
                  .filter(F.col("_pos").isNotNull())
                  .withColumn("raw_domain", F.lower("_name"))
                  .drop("_names", "_name", "_pos"))


def domain_parts(names: DataFrame) -> DataFrame:
    """Stored domain, wildcard flag, main label (second-last) and top-level label.

    No public-suffix rule: the main label of ``x.co.uk`` is ``co``.
    """
    r = F.col("raw_domain")
    domain = text.strip_wildcard(r)
    return names.select(
        "*",
        domain.alias("domain"),
        text.is_wildcard(r).alias("is_wildcard"),
        text.second_last_label(domain).alias("registered_sld"),
        text.last_label(r).alias("tld"),
    )


def homoglyph_fold(parts: DataFrame) -> DataFrame:
    return parts.withColumn("sld_norm", text.homoglyph_fold(F.col("registered_sld")))


def earliest_sighting_order() -> list[Column]:
    """Earliest seen time (null last), wildcard first, then log name (null last)."""
    return [F.col("seen_at").asc_nulls_last(), F.col("is_wildcard").desc_nulls_last(),
            F.col("ct_log").asc_nulls_last()]


def dedupe_domains(rows: DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """Keep the earliest sighting per ``(cert_sha256, domain)``, nulls grouped as one value.

    ``batch_keys`` adds columns that delimit a batch (for example the staged
    file), so one pass deduplicates each batch on its own.
    """
    keys = list(batch_keys or []) + ["cert_sha256", "domain"]
    return first_per_key(rows, keys, earliest_sighting_order())


def silver_rows(raw: DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """RAW rows to deduplicated silver rows (without ``loaded_at``)."""
    named = homoglyph_fold(domain_parts(explode_domains(raw)))
    keep = list(batch_keys or [])
    deduped = dedupe_domains(named.select(*keep, *schemas.SILVER_COLUMNS), batch_keys)
    return deduped.select(*keep, *schemas.SILVER_COLUMNS)


def silver_refresh(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One batch of RAW rows to SILVER rows, stamped with the insert time."""
    stamp = loaded_at if loaded_at is not None else utc_now_ntz()
    return silver_rows(raw).withColumn("loaded_at", stamp)


def raw_quarantine(lines: DataFrame) -> DataFrame:
    """Staged lines that cannot give a silver name, with the reason."""
    v = parse_line(F.col("line"))
    node = F.variant_get(v, DOMAINS_PATH, "variant")
    names = F.when(F.schema_of_variant(node).startswith("ARRAY"),
                   F.try_variant_get(node, "$", "array<variant>"))
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
               .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
               .when(F.coalesce(F.size(names), F.lit(0)) <= 0, F.lit("no_names")))
    return (lines.select("file_name", "line", reason.alias("reason"))
                 .filter(F.col("reason").isNotNull()))


# Reference SQL (DuckDB, over the stored tables as views) stating what the
# silver jobs return. The CTEs compose: later modules extend them.
def _number_sql(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN make_timestamp(CAST(floor(CAST(json_extract(j, '{path}') AS DOUBLE) + 0.5) "
            f"AS BIGINT) * 1000000) END")


def _string_sql(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '{path}') END")


SILVER_CTES = f"""
raw_lines AS (
  SELECT file_name, trim(line) AS j FROM staged_lines
  WHERE trim(line) <> '' AND json_valid(trim(line))
),
message_fields AS (
  SELECT file_name,
    {_string_sql(SHA256_PATH)} AS cert_sha256,
    {_string_sql(ISSUER_O_PATH)} AS issuer,
    {_number_sql(NOT_BEFORE_PATH)} AS not_before,
    {_number_sql(NOT_AFTER_PATH)} AS not_after,
    {_number_sql(SEEN_PATH)} AS seen_at,
    {_string_sql(LOG_NAME_PATH)} AS ct_log,
    CASE WHEN json_type(j, '{DOMAINS_PATH}') = 'ARRAY'
         THEN json_extract_string(j, '{DOMAINS_PATH}[*]') END AS names
  FROM raw_lines
),
exploded_names AS (
  SELECT file_name, cert_sha256, issuer, not_before, not_after, seen_at, ct_log,
         lower(unnest(names)) AS raw_domain
  FROM message_fields
),
name_parts AS (
  SELECT *, ltrim(raw_domain, '*.') AS domain, starts_with(raw_domain, '*.') AS is_wildcard,
         split_part(ltrim(raw_domain, '*.'), '.', -2) AS registered_sld,
         split_part(raw_domain, '.', -1) AS tld
  FROM exploded_names
),
folded_names AS (
  SELECT *, replace(translate(registered_sld, '0134578', 'oleastb'), 'rn', 'm') AS sld_norm
  FROM name_parts
),
silver_rows AS (
  SELECT cert_sha256, domain, registered_sld, tld, sld_norm, is_wildcard, issuer,
         not_before, not_after, seen_at, ct_log
  FROM folded_names
  QUALIFY row_number() OVER (PARTITION BY cert_sha256, domain
                             ORDER BY seen_at ASC NULLS LAST, is_wildcard DESC,
                                      ct_log ASC NULLS LAST) = 1
)"""

EXTRACT_FIELDS_SQL = f"""WITH {SILVER_CTES}
SELECT file_name, cert_sha256, issuer, not_before, not_after, seen_at, ct_log
FROM message_fields"""

EXPLODED_DOMAINS_SQL = f"""WITH {SILVER_CTES}
SELECT file_name, cert_sha256, raw_domain, seen_at, ct_log FROM exploded_names"""

DOMAIN_PARTS_SQL = f"""WITH {SILVER_CTES}
SELECT file_name, cert_sha256, raw_domain, domain, is_wildcard, registered_sld, tld
FROM name_parts"""

HOMOGLYPH_FOLD_SQL = f"""WITH {SILVER_CTES}
SELECT file_name, cert_sha256, domain, registered_sld, sld_norm FROM folded_names"""

SILVER_ROWS_SQL = f"""WITH {SILVER_CTES}
SELECT * FROM silver_rows"""

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line, reason FROM (
  SELECT file_name, line,
    CASE WHEN trim(line) = '' OR NOT json_valid(trim(line)) THEN 'invalid_json'
         WHEN json_type(trim(line)) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(trim(line), '{DOMAINS_PATH}'), '') <> 'ARRAY'
              OR json_array_length(trim(line), '{DOMAINS_PATH}') = 0 THEN 'no_names'
    END AS reason
  FROM staged_lines)
WHERE reason IS NOT NULL"""
