"""One frozen configuration for scoring, pre-filtering, log selection and governance.

Every weight and threshold the jobs use lives here, so a change of policy is a
change of one object rather than of several expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and thresholds of the threat score (0 to 100)."""

    contains_brand_points: int = 50
    combo_term_points: int = 25
    # A typosquat at edit distance d (1 <= d <= typo_max_dist) scores base - step * d.
    typo_base_points: int = 60
    typo_step_points: int = 15
    typo_max_dist: int = 2
    # A folded (homoglyph) main label within this distance of the token.
    homoglyph_points: int = 30
    homoglyph_max_dist: int = 1
    similarity_points: int = 15
    similarity_min: int = 90
    score_cap: int = 100
    alert_min_score: int = 60
    critical_min_score: int = 85
    high_min_score: int = 70

    def similarity_can_be_pruned(self) -> bool:
        """True when a pair that neither contains the token nor lies within the
        typo distance can never reach the alert threshold, so Jaro-Winkler only
        needs computing for the survivors of those two cheap tests."""
        best_without = self.combo_term_points + self.similarity_points
        return (
            best_without < self.alert_min_score
            and self.homoglyph_max_dist <= self.typo_max_dist
        )


@dataclass(frozen=True)
class PrefilterConfig:
    """Collector-side pre-filter settings."""

    max_dist: int = 2
    fuzzy_min_token_length: int = 6


# Lower-case words that mark the high-volume logs the collector may follow.
DEFAULT_LOG_NAME_MARKERS = ("argon", "xenon", "oak", "nimbus", "wyvern", "sphinx")


@dataclass(frozen=True)
class CollectorConfig:
    """How many logs to follow and how far to read each cycle."""

    log_name_markers: tuple[str, ...] = DEFAULT_LOG_NAME_MARKERS
    followed_logs: int = 4
    backfill: int = 20000
    entries_per_cycle: int = 5000
    rows_per_file: int = 200
    poll_seconds: int = 20


# Roles that see every alert row; any other or unknown role is treated as a partner.
PRIVILEGED_ROLES = ("ADMIN", "ENGINEER", "ANALYST")
DEFAULT_ROLE = "PARTNER"
# Severities a partner may see.
CONFIRMED_SEVERITIES = ("CRITICAL", "HIGH")
MASKED_FINGERPRINT = "***MASKED***"
# Traffic Light Protocol levels accepted on exported datasets.
TLP_LEVELS = ("CLEAR", "GREEN", "AMBER", "RED")
DEFAULT_TLP = "AMBER"


@dataclass(frozen=True)
class Settings:
    scoring: ScoringConfig = field(default_factory=ScoringConfig)
    prefilter: PrefilterConfig = field(default_factory=PrefilterConfig)
    collector: CollectorConfig = field(default_factory=CollectorConfig)


DEFAULT_SETTINGS = Settings()
