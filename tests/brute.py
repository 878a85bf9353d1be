"""Plain-Python versions of the rules, to test the Spark jobs against."""

from __future__ import annotations

from ctsentry.config import ScoringConfig
from ctsentry.functions.similarity import jaro_winkler_value


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        row = [i]
        for j, cb in enumerate(b, 1):
            row.append(min(prev[j] + 1, row[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = row
    return prev[-1]


def fold(label: str) -> str:
    return label.translate(str.maketrans("0134578", "oleastb")).replace("rn", "m")


def parts(raw: str):
    raw = raw.lower()
    domain = raw.lstrip("*.")
    labels = domain.split(".")
    sld = labels[-2] if len(labels) >= 2 else ""
    return domain, raw.startswith("*."), sld, raw.split(".")[-1], fold(sld)


def whitelisted(domain: str, legit: list[str]) -> bool:
    return any(domain == l or domain.endswith("." + l) for l in legit)


def score(domain: str, sld: str, norm: str, token: str, terms: list[str],
          cfg: ScoringConfig = ScoringConfig()):
    contains = token in domain.replace("-", "")
    combo = any(t in domain for t in terms)
    folded = norm != sld
    dist = levenshtein(norm, token)
    jw = jaro_winkler_value(norm, token)
    total = 0
    total += cfg.contains_brand_points if contains else 0
    total += cfg.combo_term_points if combo else 0
    total += (cfg.typo_base_points - cfg.typo_step_points * dist) if 1 <= dist <= 2 else 0
    total += cfg.homoglyph_points if folded and dist <= 1 else 0
    total += cfg.similarity_points if jw >= 90 else 0
    total = min(100, total)
    if contains and combo:
        kind = "COMBOSQUATTING"
    elif contains:
        kind = "BRAND_ABUSE"
    elif 1 <= dist <= 2:
        kind = "TYPOSQUATTING"
    elif folded and dist == 0:
        kind = "HOMOGLYPH"
    else:
        kind = "FUZZY_MATCH"
    sev = "CRITICAL" if total >= 85 else "HIGH" if total >= 70 else "MEDIUM"
    alert = (contains or dist <= 2 or jw >= 90) and total >= 60
    return dict(contains_brand=contains, has_combo_term=combo, edit_dist=dist, jw_sim=jw,
                threat_score=total, attack_type=kind, severity=sev, alert=alert)
