"""Columns that Spark computes once, however often they are used."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a one-row generator, so that later filters which
    Catalyst pushes down refer to the generated values instead of inlining
    (and recomputing) expensive expressions such as Jaro-Winkler."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, though ``use`` names it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)
