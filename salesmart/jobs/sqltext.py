"""Building blocks of the DuckDB SQL that states what each job returns.

The statements run over the landed tables registered as views under their
table names.  Money is exact DECIMAL and rounded once, half away from zero;
ratios use integer arithmetic so they round exactly like the Spark jobs.
"""

from __future__ import annotations

# Order lines with exact line revenue and the calendar day of the order.
LINES_CTE = """lines AS (
    SELECT *,
           CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4)) AS revenue,
           CAST(order_date AS DATE) AS day
    FROM order_lines
)"""

# Order lines matched to the product list on exactly equal product ids.
JOINED_CTE = """joined AS (
    SELECT l.*, p.product_name, p.category, CAST(p.cost AS DECIMAL(18,4)) AS cost
    FROM lines l JOIN product_catalog p ON l.product_id = p.product_id
)"""


def money(expr: str) -> str:
    """Round an exact decimal half away from zero to cents, as DOUBLE."""
    return f"CAST(ROUND({expr}, 2) AS DOUBLE)"


def ratio(numerator: str, denominator: str) -> str:
    """numerator / denominator rounded half away from zero to 2 places, exactly."""
    n = f"CAST(({numerator}) * 10000 AS HUGEINT)"
    d = f"CAST(({denominator}) * 10000 AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)"
    )


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator)
