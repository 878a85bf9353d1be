"""String similarity as Spark SQL expressions.

Levenshtein is Spark's built-in (counted in characters; with a bound it gives
-1 when over). Jaro-Winkler has no built-in, so it is written with higher-order
functions and computed in exact integers, because values such as a token
followed by an equally long suffix sit exactly on the 0.90 boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctsentry.session import pickle_by_value


def edit_distance(left: Column, right: Column, bound: int | None = None) -> Column:
    return F.levenshtein(left, right, bound) if bound is not None else F.levenshtein(left, right)


def _jaro_winkler_sql(s: str, u: str) -> str:
    """Jaro-Winkler similarity of columns ``s`` and ``u`` on a 0-100 integer scale.

    Matching is greedy left to right over ``s``: each character takes the first
    unmatched equal character of ``u`` within the window
    ``max(0, max(a, b) div 2 - 1)``. ``t`` is half the number of positions where
    the matched sequences differ; the prefix bonus (at most 4 characters, weight
    0.1) applies only when Jaro exceeds 0.7. With ``N = m*m*(a+b) + (m-t)*a*b``
    and ``D = 3*a*b*m`` (so Jaro = N / D) the result is
    ``10*(N*(10-p) + p*D) div D`` above 0.7 and ``100*N div D`` otherwise.

    A matched character of ``u`` is overwritten by U+FFFF, which no text holds.
    Intermediate values are bound once with ``transform(array(x), v -> ...)``.
    """
    a = f"char_length({s})"
    b = f"char_length({u})"
    w = f"greatest(0, cast(div(greatest({a}, {b}), 2) AS int) - 1)"
    mark = r"'\uFFFF'"
    char = f"substring({s}, i + 1, 1)"
    place = f"locate({char}, acc.rest, greatest(0, i - {w}) + 1)"
    step = (f"element_at(transform(array({place}), j -> CASE WHEN j BETWEEN 1 AND i + {w} + 1 "
            f"THEN named_struct('rest', overlay(acc.rest PLACING {mark} FROM j FOR 1), "
            f"'sm', concat(acc.sm, {char})) ELSE acc END), 1)")
    state = (f"aggregate(sequence(0, {a} - 1), named_struct('rest', {u}, 'sm', ''), "
             f"(acc, i) -> {step})")
    matched = (f"element_at(transform(array({state}), done -> named_struct('sm', done.sm, 'um', "
               f"array_join(transform(filter(sequence(1, {b}), "
               f"k -> substring(done.rest, k, 1) = {mark}), k -> substring({u}, k, 1)), ''))), 1)")
    # From the matched sequences: m, t, prefix length p, then N and D.
    counts = (
        "named_struct('m', cast(char_length(st.sm) AS bigint), "
        "'t', cast(div(size(filter(sequence(1, greatest(char_length(st.sm), 1)), "
        "k -> k <= char_length(st.sm) AND substring(st.sm, k, 1) <> substring(st.um, k, 1))), 2) "
        "AS bigint))"
    )
    prefix = (
        f"coalesce(array_min(filter(sequence(1, least(4, {a}, {b})), "
        f"k -> substring({s}, k, 1) <> substring({u}, k, 1))) - 1, least(4, {a}, {b}))"
    )
    nd = (
        f"named_struct('m', c.m, 'p', cast({prefix} AS bigint), "
        f"'n', c.m * c.m * ({a} + {b}) + (c.m - c.t) * {a} * {b}, "
        f"'d', 3 * cast({a} AS bigint) * {b} * c.m)"
    )
    score = (
        "CASE WHEN v.m = 0 THEN 0 "
        "WHEN 10 * v.n > 7 * v.d THEN cast(div(10 * (v.n * (10 - v.p) + v.p * v.d), v.d) AS int) "
        "ELSE cast(div(100 * v.n, v.d) AS int) END"
    )
    body = (
        f"element_at(transform(array({matched}), st -> "
        f"element_at(transform(array({counts}), c -> "
        f"element_at(transform(array({nd}), v -> {score}), 1)), 1)), 1)"
    )
    return (
        f"CASE WHEN {s} IS NULL OR {u} IS NULL THEN NULL "
        f"WHEN {a} = 0 OR {b} = 0 THEN 0 ELSE {body} END"
    )


def jaro_winkler(s: str, u: str) -> Column:
    """Jaro-Winkler similarity (0-100 integer) of two string columns, given by name."""
    return F.expr(_jaro_winkler_sql(f"`{s}`", f"`{u}`"))


def jaro_winkler_value(s: str | None, u: str | None) -> int | None:
    """The same similarity for two Python strings (used inside Arrow batches)."""
    if s is None or u is None:
        return None
    a, b = len(s), len(u)
    if a == 0 or b == 0:
        return 0
    w = max(0, max(a, b) // 2 - 1)
    used = [False] * b
    sm = []
    for i, c in enumerate(s):
        for j in range(max(0, i - w), min(b - 1, i + w) + 1):
            if not used[j] and u[j] == c:
                used[j] = True
                sm.append(c)
                break
    m = len(sm)
    if m == 0:
        return 0
    um = [u[k] for k in range(b) if used[k]]
    t = sum(1 for x, y in zip(sm, um) if x != y) // 2
    p = 0
    for k in range(min(4, a, b)):
        if s[k] != u[k]:
            break
        p += 1
    n = m * m * (a + b) + (m - t) * a * b
    d = 3 * a * b * m
    return (10 * (n * (10 - p) + p * d)) // d if 10 * n > 7 * d else (100 * n) // d


def _jaro_winkler_batch(s, u):
    import pandas as pd

    pairs = list(zip(s, u))
    values = {pair: jaro_winkler_value(*pair) for pair in set(pairs)}
    return pd.Series([values[pair] for pair in pairs], dtype="Int32")


def jaro_winkler_batched(s: Column, u: Column) -> Column:
    """Jaro-Winkler over Arrow batches, each different pair of a batch computed once.

    Measured several times faster than the expression above, also where few pairs
    are left to score, so all scoring uses it.
    """
    pickle_by_value(__name__)
    udf = F.pandas_udf(_jaro_winkler_batch, "int")
    return udf(s, u)
