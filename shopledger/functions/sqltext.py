"""Building blocks for the reference SQL (DuckDB dialect) kept beside the queries.

The reference SQL restates what a query returns in plain SQL over the raw
tables, for tests that compare it with the Spark job. Ratios are rounded
half away from zero with exact integer arithmetic, as in ``money``.
"""

from __future__ import annotations

#: Distinct order lines and payments (exact repeats once).
ITEMS = "(SELECT DISTINCT * FROM order_items)"
PAYS = "(SELECT DISTINCT * FROM payments)"
HIST = "(SELECT DISTINCT * FROM order_status_history)"
#: Net amount of a line.
NET = "(i.quantity * i.unit_price * (1 - i.discount_pct))"


def month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def ratio(num: str, den: str, places: int, factor: int = 1, as_type: str = "DOUBLE") -> str:
    """SQL for factor * num / den rounded half away from zero; NULL when den is 0 or NULL."""
    n = f"CAST(CAST(({num}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * {factor}"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    q = f"((abs({n}) * {2 * 10 ** places} + abs({d})) // NULLIF(2 * abs({d}), 0))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST('{10 ** -places:.{places}f}' AS DECIMAL(18,{places}))"
    scaled = f"(CAST({signed} AS DECIMAL(38,0)) * {unit})"
    value = f"CAST(CAST({signed} AS DECIMAL(38,0)) / {10 ** places} AS {as_type})" if as_type == "DOUBLE" \
        else f"CAST({scaled} AS {as_type})"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE {value} END)"


def pct(num: str, den: str, places: int = 1) -> str:
    return ratio(num, den, places, factor=100)


def money_mean(total: str, count: str) -> str:
    return ratio(total, count, 2, as_type="DECIMAL(22,2)")


def rnd(expr: str, typ: str = "DECIMAL(22,2)") -> str:
    return f"CAST(round({expr}, 2) AS {typ})"
