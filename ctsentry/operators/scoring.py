"""Pairing names with protected brands and scoring each pair.

Brands are reference data, so they are inlined as a literal array and
each kept name is expanded with ``inline`` (a generator next to the scan): no
cross join, no shuffle. Per-name values (combo term flag, folding flag,
hyphen-free name) are computed once before the expansion. For the alert table
the cheap tests (token containment, bounded edit distance) run first and
Jaro-Winkler is computed only on the survivors, which is exact whenever the
configuration says the other pairs cannot reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctsentry.config import DEFAULT_SETTINGS, ScoringConfig, Settings
from ctsentry.functions import text
from ctsentry.functions.dimensions import array_literal
from ctsentry.functions.once import computed_once
from ctsentry.functions.similarity import edit_distance, jaro_winkler_batched
from ctsentry.functions.sqltext import jaro_winkler_sql, levenshtein_sql
from ctsentry.operators.silver import SILVER_CTES
from ctsentry.operators.whitelist import LEGIT_CTES


def brand_literal(brands: DataFrame) -> Column:
    rows = brands.select("brand_name", "brand_token").collect()
    return array_literal([r.asDict() for r in rows],
                         "struct<brand_name: string, brand_token: string>")


def combo_term_list(terms: DataFrame) -> list[str]:
    rows = terms.select("term").filter(F.col("term").isNotNull()).distinct().collect()
    return sorted(r["term"] for r in rows)


def brand_pairs(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Every row paired with every brand: adds ``brand_name`` and ``brand_token``."""
    return rows.select("*", F.inline(brand_literal(brands)))


def combo_term_flag(domain: Column, terms: list[str]) -> Column:
    """Some combo term occurs anywhere in the name (hyphens kept, inside words too)."""
    return text.contains_any(domain, terms)


def contains_brand(domain: Column, token: Column) -> Column:
    """The token occurs in the whole name with hyphens removed (the name is not folded)."""
    return F.contains(F.replace(domain, F.lit("-"), F.lit("")), token)


def folded(sld_norm: Column, registered_sld: Column) -> Column:
    return sld_norm != registered_sld


def _points(cond: Column, pts) -> Column:
    return F.when(cond, pts).otherwise(F.lit(0))


def threat_score(cfg: ScoringConfig, contains: Column, combo: Column, dist: Column,
                 jw: Column, is_folded: Column) -> Column:
    typo = dist.between(1, cfg.typo_max_dist)
    total = (_points(contains, F.lit(cfg.contains_brand_points))
             + _points(combo, F.lit(cfg.combo_term_points))
             + _points(typo, F.lit(cfg.typo_base_points) - F.lit(cfg.typo_step_points) * dist)
             + _points(is_folded & (dist <= cfg.homoglyph_max_dist), F.lit(cfg.homoglyph_points))
             + _points(jw >= cfg.similarity_min, F.lit(cfg.similarity_points)))
    return F.least(F.lit(cfg.score_cap), total).cast("int")


def attack_type(cfg: ScoringConfig, contains: Column, combo: Column, dist: Column,
                is_folded: Column) -> Column:
    return (F.when(contains & combo, F.lit("COMBOSQUATTING"))
             .when(contains, F.lit("BRAND_ABUSE"))
             .when(dist.between(1, cfg.typo_max_dist), F.lit("TYPOSQUATTING"))
             .when(is_folded & (dist == 0), F.lit("HOMOGLYPH"))
             .otherwise(F.lit("FUZZY_MATCH")))


def severity(cfg: ScoringConfig, score: Column) -> Column:
    return (F.when(score >= cfg.critical_min_score, F.lit("CRITICAL"))
             .when(score >= cfg.high_min_score, F.lit("HIGH"))
             .otherwise(F.lit("MEDIUM")))


def gate(cfg: ScoringConfig, contains: Column, dist: Column, jw: Column,
         score: Column) -> Column:
    return ((contains | (dist <= cfg.typo_max_dist) | (jw >= cfg.similarity_min))
            & (score >= cfg.alert_min_score))


def with_name_features(rows: DataFrame, terms: list[str]) -> DataFrame:
    """Per-name features, computed before pairing with brands."""
    return rows.withColumns({
        "has_combo_term": combo_term_flag(F.col("domain"), terms),
        "folded": folded(F.col("sld_norm"), F.col("registered_sld")),
        "_hyphenless": F.replace(F.col("domain"), F.lit("-"), F.lit("")),
    })


def compared_pairs(rows: DataFrame, brands: DataFrame, terms: DataFrame,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every (row, brand) pair with edit distance, token containment and attack type."""
    pairs = brand_pairs(with_name_features(rows, combo_term_list(terms)), brands)
    pairs = computed_once(pairs, {
        "contains_brand": F.contains(F.col("_hyphenless"), F.col("brand_token")),
        "edit_dist": edit_distance(F.col("sld_norm"), F.col("brand_token")),
    })
    return pairs.withColumn("attack_type", attack_type(
        settings.scoring, F.col("contains_brand"), F.col("has_combo_term"), F.col("edit_dist"),
        F.col("folded")))


def scored_pairs(rows: DataFrame, brands: DataFrame, terms: DataFrame,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every (row, brand) pair with all features, score, type and severity."""
    pairs = computed_once(compared_pairs(rows, brands, terms, settings), {
        "jw_sim": jaro_winkler_batched(F.col("sld_norm"), F.col("brand_token"))})
    return _finish(pairs, settings.scoring)


def _finish(pairs: DataFrame, cfg: ScoringConfig) -> DataFrame:
    c, k, d, j, f = (F.col("contains_brand"), F.col("has_combo_term"), F.col("edit_dist"),
                     F.col("jw_sim"), F.col("folded"))
    pairs = pairs.withColumn("threat_score", threat_score(cfg, c, k, d, j, f))
    return pairs.withColumns({
        "attack_type": attack_type(cfg, c, k, d, f),
        "severity": severity(cfg, F.col("threat_score")),
        "_passes": gate(cfg, c, d, j, F.col("threat_score")),
    })


def alerts(kept: DataFrame, brands: DataFrame, terms: DataFrame,
           settings: Settings = DEFAULT_SETTINGS, scored_at: Column | None = None,
           extra_columns: list[str] | None = None) -> DataFrame:
    """Alerting pairs of already whitelisted-out rows.

    ``extra_columns`` carries columns of the input rows through (for example
    the staged file of a stream).
    """
    cfg = settings.scoring
    extra = list(extra_columns or [])
    pairs = brand_pairs(with_name_features(kept, combo_term_list(terms)), brands)
    pairs = pairs.withColumn("contains_brand",
                             F.contains(F.col("_hyphenless"), F.col("brand_token")))
    if cfg.similarity_can_be_pruned():
        near = edit_distance(F.col("sld_norm"), F.col("brand_token"), cfg.typo_max_dist) >= 0
        pairs = pairs.filter(F.col("contains_brand") | near)
    pairs = computed_once(pairs, {
        "edit_dist": edit_distance(F.col("sld_norm"), F.col("brand_token")),
        "jw_sim": jaro_winkler_batched(F.col("sld_norm"), F.col("brand_token")),
    })
    scored = _finish(pairs, cfg).filter(F.col("_passes"))
    stamp = scored_at if scored_at is not None else F.current_timestamp()
    return scored.select(
        "domain", "brand_name", "cert_sha256", "issuer", "seen_at", "not_before", "tld",
        F.col("edit_dist").cast("int").alias("edit_dist"),
        F.col("jw_sim").cast("int").alias("jw_sim"),
        "attack_type", "threat_score", "severity",
        stamp.alias("scored_at"), *extra)


# Reference SQL (DuckDB) for scoring, with the default configuration's weights.
def _scoring_ctes(cfg: ScoringConfig = DEFAULT_SETTINGS.scoring) -> str:
    def pts(cond, value):
        return f"CASE WHEN {cond} THEN {value} ELSE 0 END"

    return f"""{SILVER_CTES},{LEGIT_CTES},
brand_pair_rows AS (
  SELECT k.cert_sha256, k.domain, k.registered_sld, k.sld_norm, k.tld, k.issuer, k.seen_at,
         k.not_before, b.brand_name, b.brand_token
  FROM kept_rows k CROSS JOIN brands b
),
pair_features AS (
  SELECT *,
    contains(replace(domain, '-', ''), brand_token) AS contains_brand,
    EXISTS (SELECT 1 FROM combo_terms t WHERE contains(domain, t.term)) AS has_combo_term,
    sld_norm <> registered_sld AS folded,
    {levenshtein_sql('sld_norm', 'brand_token')} AS edit_dist,
    {jaro_winkler_sql('sld_norm', 'brand_token')} AS jw_sim
  FROM brand_pair_rows
),
pair_scores AS (
  SELECT *, CAST(least({cfg.score_cap},
      {pts('contains_brand', cfg.contains_brand_points)}
    + {pts('has_combo_term', cfg.combo_term_points)}
    + {pts(f'edit_dist BETWEEN 1 AND {cfg.typo_max_dist}',
           f'{cfg.typo_base_points} - {cfg.typo_step_points} * edit_dist')}
    + {pts(f'folded AND edit_dist <= {cfg.homoglyph_max_dist}', cfg.homoglyph_points)}
    + {pts(f'jw_sim >= {cfg.similarity_min}', cfg.similarity_points)}) AS INTEGER) AS threat_score
  FROM pair_features
),
scored_pairs AS (
  SELECT *,
    CASE WHEN contains_brand AND has_combo_term THEN 'COMBOSQUATTING'
         WHEN contains_brand THEN 'BRAND_ABUSE'
         WHEN edit_dist BETWEEN 1 AND {cfg.typo_max_dist} THEN 'TYPOSQUATTING'
         WHEN folded AND edit_dist = 0 THEN 'HOMOGLYPH'
         ELSE 'FUZZY_MATCH' END AS attack_type,
    CASE WHEN threat_score >= {cfg.critical_min_score} THEN 'CRITICAL'
         WHEN threat_score >= {cfg.high_min_score} THEN 'HIGH' ELSE 'MEDIUM' END AS severity
  FROM pair_scores
),
alert_rows AS (
  SELECT domain, brand_name, cert_sha256, issuer, seen_at, not_before, tld, edit_dist, jw_sim,
         attack_type, threat_score, severity
  FROM scored_pairs
  WHERE (contains_brand OR edit_dist <= {cfg.typo_max_dist} OR jw_sim >= {cfg.similarity_min})
    AND threat_score >= {cfg.alert_min_score}
)"""


SCORING_CTES = _scoring_ctes()

BRAND_PAIRS_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, registered_sld, sld_norm, brand_name, brand_token
FROM brand_pair_rows"""

PAIR_EDIT_DISTANCE_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, brand_name, edit_dist FROM pair_features"""

PAIR_JARO_WINKLER_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, brand_name, jw_sim FROM pair_features"""

PAIR_CONTAINS_BRAND_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, brand_name, contains_brand FROM pair_features"""

COMBO_TERM_FLAG_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain,
       EXISTS (SELECT 1 FROM combo_terms t WHERE contains(domain, t.term)) AS has_combo_term
FROM kept_rows"""

ATTACK_TYPE_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, brand_name, attack_type FROM scored_pairs"""

THREAT_SCORE_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, brand_name, threat_score FROM scored_pairs"""

SEVERITY_SQL = f"""WITH {SCORING_CTES}
SELECT cert_sha256, domain, brand_name, threat_score, severity FROM scored_pairs"""
