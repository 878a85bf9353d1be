"""DuckDB expressions used by the reference SQL that states what each job returns.

DuckDB's own ``levenshtein`` counts bytes and its Jaro-Winkler uses another
variant, so both are written here in characters with list lambdas, following
the same definitions as the Spark expressions.
"""

from __future__ import annotations


def levenshtein_sql(a: str, b: str) -> str:
    """Edit distance in characters between DuckDB string expressions ``a`` and ``b``."""
    return (
        f"list_reduce(range(1, length({a}) + 1), "
        f"lambda prev, i: list_reduce(range(1, length({b}) + 1), "
        f"lambda row, j: list_append(row, least(prev[j + 1] + 1, row[j] + 1, "
        f"prev[j] + CASE WHEN substring({a}, i, 1) = substring({b}, j, 1) THEN 0 ELSE 1 END)), "
        f"[i]), range(0, length({b}) + 1))[length({b}) + 1]"
    )


def jaro_winkler_sql(s: str, u: str) -> str:
    """Jaro-Winkler on a 0-100 integer scale, exact integer form, in characters."""
    a, b = f"length({s})", f"length({u})"
    w = f"greatest(0, greatest({a}, {b}) // 2 - 1)"
    pick = (f"list_filter(range(greatest(0, i - {w}), least({b} - 1, i + {w}) + 1), "
            f"lambda k: substring({u}, k + 1, 1) = substring({s}, i + 1, 1) "
            f"AND NOT acc.used[k + 1])[1]")
    step = (f"list_transform([{pick}], lambda j: {{'used': CASE WHEN j IS NULL THEN acc.used "
            f"ELSE list_transform(range(0, {b}), lambda k: acc.used[k + 1] OR k = j) END, "
            f"'sm': CASE WHEN j IS NULL THEN acc.sm ELSE acc.sm || substring({s}, i + 1, 1) END}})[1]")
    state = (f"list_reduce(range(0, {a}), lambda acc, i: {step}, "
             f"{{'used': list_transform(range(0, {b}), lambda k: false), 'sm': ''}})")
    um = (f"array_to_string(list_transform(list_filter(range(0, {b}), lambda k: st.used[k + 1]), "
          f"lambda k: substring({u}, k + 1, 1)), '')")
    m = "length(st.sm)"
    x = f"len(list_filter(range(1, {m} + 1), lambda k: substring(st.sm, k, 1) <> substring({um}, k, 1)))"
    p = (f"coalesce(list_filter(range(1, least(4, {a}, {b}) + 1), "
         f"lambda k: substring({s}, k, 1) <> substring({u}, k, 1))[1] - 1, least(4, {a}, {b}))")
    n = f"(CAST({m} AS BIGINT) * {m} * ({a} + {b}) + ({m} - ({x}) // 2) * {a} * {b})"
    d = f"(3 * CAST({a} AS BIGINT) * {b} * {m})"
    score = (f"CASE WHEN {m} = 0 THEN 0 WHEN 10 * {n} > 7 * {d} "
             f"THEN CAST((10 * ({n} * (10 - {p}) + {p} * {d})) // {d} AS INTEGER) "
             f"ELSE CAST((100 * {n}) // {d} AS INTEGER) END")
    return (f"CASE WHEN {s} IS NULL OR {u} IS NULL THEN NULL WHEN {a} = 0 OR {b} = 0 THEN 0 "
            f"ELSE list_transform([{state}], lambda st: {score})[1] END")
