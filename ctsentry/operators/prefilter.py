"""The collector's brand pre-filter.

It is deliberately cheaper and looser than scoring: a name passes when a
pre-filter token occurs in it (or in its normal form), or when its main label,
normalised, lies within a small edit distance of a long token. Tokens come
from the brands' keywords and are inlined as literals, so each test is a
codegen'd expression on the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctsentry.config import DEFAULT_SETTINGS, PrefilterConfig, Settings
from ctsentry.functions import text
from ctsentry.functions.dimensions import array_literal
from ctsentry.functions.once import computed_once
from ctsentry.functions.sqltext import levenshtein_sql
from ctsentry.operators.scoring import SCORING_CTES


def prefilter_tokens(brands: DataFrame) -> DataFrame:
    """Every keyword of every brand with '-' and '_' removed, each text once."""
    return (brands.select(F.explode("keywords").alias("_k"))
                  .select(F.translate("_k", "-_", "").alias("token"))
                  .filter(F.col("token").isNotNull())
                  .distinct())


def token_list(brands: DataFrame) -> list[str]:
    return sorted(r["token"] for r in prefilter_tokens(brands).collect())


def _bare(name: Column) -> Column:
    return text.strip_wildcard(F.lower(name))


def passes_substring(name: Column, tokens: list[str]) -> Column:
    """A token occurs in the lower-cased, wildcard-stripped name or in its normal form."""
    d = _bare(name)
    return text.contains_any(d, tokens) | text.contains_any(text.prefilter_normalize(d), tokens)


def passes_fuzzy(name: Column, tokens: list[str],
                 cfg: PrefilterConfig = DEFAULT_SETTINGS.prefilter) -> Column:
    """The normalised main label (the whole name when dotless) is within
    ``max_dist`` edits of some token of at least ``fuzzy_min_token_length`` characters."""
    d = _bare(name)
    label = F.when(F.contains(d, F.lit(".")), text.second_last_label(d)).otherwise(d)
    norm = text.prefilter_normalize(label)
    long_tokens = [t for t in tokens if len(t) >= cfg.fuzzy_min_token_length]
    if not long_tokens:
        return F.when(norm.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return F.exists(array_literal(long_tokens), lambda t: F.levenshtein(norm, t, cfg.max_dist) >= 0)


def passes(name: Column, tokens: list[str],
           cfg: PrefilterConfig = DEFAULT_SETTINGS.prefilter) -> Column:
    """Cheap test first: the substring test short-circuits the fuzzy one."""
    return passes_substring(name, tokens) | passes_fuzzy(name, tokens, cfg)


def hits(all_domains: Column, tokens: list[str],
         cfg: PrefilterConfig = DEFAULT_SETTINGS.prefilter) -> Column:
    """The names of a certificate that pass, in ``all_domains`` order."""
    return F.filter(all_domains, lambda n: F.coalesce(passes(n, tokens, cfg), F.lit(False)))


def candidate_certificates(messages: DataFrame, tokens: list[str],
                           cfg: PrefilterConfig = DEFAULT_SETTINGS.prefilter) -> DataFrame:
    """Whole certificates with at least one passing name, plus the list of hits."""
    return (computed_once(messages, {"hits": hits(F.col("all_domains"), tokens, cfg)})
            .filter(F.size("hits") > 0))


def prefilter_misses(alerts: DataFrame, brands: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Alerting (domain, brand) pairs whose name the pre-filter would have rejected."""
    tokens = token_list(brands)
    missed = alerts.filter(~F.coalesce(passes(F.col("domain"), tokens, settings.prefilter),
                                       F.lit(False)))
    return (missed.groupBy("domain", "brand_name")
                  .agg(F.max("threat_score").cast("int").alias("threat_score")))


# Reference SQL (DuckDB).
PREFILTER_TOKENS_SQL = """
SELECT DISTINCT replace(replace(k, '-', ''), '_', '') AS token
FROM (SELECT unnest(keywords) AS k FROM brands)"""


def _norm_sql(x: str) -> str:
    return (f"replace(replace(replace(translate(lower({x}), '0134578', 'oleastb'), 'rn', 'm'), "
            f"'-', ''), '_', '')")


def _passes_sql(name: str) -> str:
    d = f"ltrim(lower({name}), '*.')"
    label = f"CASE WHEN contains({d}, '.') THEN split_part({d}, '.', -2) ELSE {d} END"
    return (f"(EXISTS (SELECT 1 FROM prefilter_tokens t WHERE contains({d}, t.token) "
            f"OR contains({_norm_sql(d)}, t.token)) "
            f"OR EXISTS (SELECT 1 FROM prefilter_tokens t WHERE length(t.token) >= 6 AND "
            f"{levenshtein_sql(_norm_sql(label), 't.token')} <= 2))")


PREFILTER_MISSES_SQL = f"""WITH {SCORING_CTES},
prefilter_tokens AS ({PREFILTER_TOKENS_SQL})
SELECT domain, brand_name, max(threat_score) AS threat_score
FROM alert_rows WHERE NOT {_passes_sql('domain')}
GROUP BY domain, brand_name"""
