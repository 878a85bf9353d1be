"""Column expressions for host names. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digit look-alikes and the letters they imitate, position by position.
LOOKALIKE_DIGITS = "0134578"
LOOKALIKE_LETTERS = "oleastb"


def strip_wildcard(name: Column) -> Column:
    """Remove every leading '*' and '.' character (a character set, not a prefix)."""
    return F.ltrim(name, F.lit("*."))


def is_wildcard(name: Column) -> Column:
    return name.startswith("*.")


def second_last_label(name: Column) -> Column:
    """The second-last '.'-label, '' when the name has a single label."""
    return F.split_part(name, F.lit("."), F.lit(-2))


def last_label(name: Column) -> Column:
    return F.split_part(name, F.lit("."), F.lit(-1))


def homoglyph_fold(label: Column) -> Column:
    """Digits to the letters they imitate, then each 'rn' (left to right) to 'm'.
    Hyphens and underscores are kept."""
    return F.replace(F.translate(label, LOOKALIKE_DIGITS, LOOKALIKE_LETTERS),
                     F.lit("rn"), F.lit("m"))


def prefilter_normalize(name: Column) -> Column:
    """Collector normal form: lower case, digit look-alikes, rn to m, then
    hyphens and underscores removed (so 'r-n' stays 'rn')."""
    return F.translate(homoglyph_fold(F.lower(name)), "-_", "")


def literal_alternation(values: list[str]) -> str:
    """A Java regular expression that finds any of the literal values.

    Values share their beginnings, so the search at one place tries each character
    once, however many values there are.
    """
    tree: dict = {}
    for value in sorted(values, key=len):
        node = tree
        for c in value:
            if "" in node:  # a shorter value is found here already
                break
            node = node.setdefault(c, {})
        else:
            node.clear()
            node[""] = {}

    def pattern(node: dict) -> str:
        written = ""
        while len(node) == 1 and "" not in node:
            (c, node), = node.items()
            written += c if c.isalnum() else f"\\x{{{ord(c):x}}}"
        if "" in node:
            return written
        return written + "(?:" + "|".join(pattern({c: node[c]}) for c in sorted(node)) + ")"

    return pattern(tree) or "(?:)"


def contains_any(text: Column, values: list[str]) -> Column:
    """True when some value occurs as a substring of text; false for no values."""
    values = [v for v in values if v is not None]
    if not values:
        return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return text.rlike(literal_alternation(values))
