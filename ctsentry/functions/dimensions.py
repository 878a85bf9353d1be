"""Reference data as literals of the plan.

Brands, combo terms and pre-filter tokens are lists that people keep. Inlining them
lets every per-name test run as an expression next to the scan, with no join at all.
A list goes into the plan as one JSON text, which Spark folds to one constant, so
thousands of entries cost no more planning than ten.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctsentry.config import DEFAULT_SETTINGS, Settings


def array_literal(values: list, element: str = "string") -> Column:
    """A constant array of strings, or of structs given as dictionaries."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element}>")


def dimension_fingerprint(brands: DataFrame, terms: DataFrame,
                          settings: Settings = DEFAULT_SETTINGS) -> str:
    """A digest of everything besides SILVER that decides the alert rows."""
    brand_rows = brands.select("brand_name", "brand_token", "legit_domains").collect()
    term_rows = terms.select("term").collect()
    doc = {
        "brands": sorted([r["brand_name"], r["brand_token"], sorted(r["legit_domains"] or [])]
                         for r in brand_rows),
        "terms": sorted(r["term"] for r in term_rows if r["term"] is not None),
        "scoring": dataclasses.asdict(settings.scoring),
    }
    return hashlib.sha256(json.dumps(doc, sort_keys=True, default=str).encode()).hexdigest()
