"""SQL fragments (DuckDB dialect) shared by the reference SQL modules.

Means are sums of whole micro-units in a BIGINT, which is exact for values of up
to six decimals below 1e12, as all ratings and readings of the tables are.
"""


def rounded_mean(col: str, half_even: bool = False) -> str:
    """Aggregate SQL: mean of non-null ``col`` rounded to 2 decimals, exactly."""
    s = (f"sum(TRY_CAST(round(CASE WHEN abs({col}) < 1e12 THEN {col} END * 1000000) "
         "AS BIGINT))")
    n = f"count({col})"
    d = f"({n} * 10000)"
    q = f"(abs({s}) // {d})"
    r = f"(abs({s}) % {d})"
    if half_even:
        bump = f"(2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1))"
    else:
        bump = f"(2 * {r} >= {d})"
    steps = f"({q} + CASE WHEN {bump} THEN 1 ELSE 0 END)"
    odd = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT abs({col}) < 1e12)"
    return (f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) "
            f"WHEN {odd} > 0 THEN avg({col}) "
            f"ELSE CAST(CASE WHEN {s} < 0 THEN -{steps} ELSE {steps} END AS DOUBLE) / 100.0 END")


def exact_mean(col: str) -> str:
    """Aggregate SQL: unrounded mean as the exact micro-unit sum divided once."""
    s = (f"sum(TRY_CAST(round(CASE WHEN abs({col}) < 1e12 THEN {col} END * 1000000) "
         "AS BIGINT))")
    odd = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT abs({col}) < 1e12)"
    return (f"CASE WHEN count({col}) = 0 THEN CAST(NULL AS DOUBLE) "
            f"WHEN {odd} > 0 THEN avg({col}) "
            f"ELSE CAST({s} AS DOUBLE) / (CAST(count({col}) AS DOUBLE) * 1000000.0) END")
