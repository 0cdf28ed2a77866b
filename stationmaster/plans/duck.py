"""SQL fragments for the DuckDB statements that restate the reports.

DuckDB divides decimals in floating point, so exact means are written in
integer arithmetic: for an integer total S over n values the mean at p places
is sign(S) * ((2*|S|*10^k + n) // (2n)) scaled back, which rounds half away
from zero.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A decimal(10,2) expression as integer cents."""
    return f"(({expr}) * 100)::BIGINT"


def int_ratio(num: str, den: str, places: int) -> str:
    """Exactly rounded num/den for integer num and den, as DECIMAL(38, places)."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"(sign({num}) * ((2 * abs({num})::HUGEINT * {scale} + ({den})) // (2 * ({den}))))::DECIMAL(38,0)"
        f" * 0.{'0' * (places - 1)}1 END)"
    )


def money_mean(amount: str, places: int = 6) -> str:
    """Exact mean of a decimal(10,2) column at `places` places."""
    return (
        f"(CASE WHEN count({amount}) = 0 THEN NULL ELSE "
        f"(sign(sum({cents(amount)})) * ((2 * abs(sum({cents(amount)}))::HUGEINT * {10 ** (places - 2)}"
        f" + count({amount})) // (2 * count({amount}))))::DECIMAL(38,0) * 0.{'0' * (places - 1)}1 END)"
    )


def money_ratio(cents_total: str, n: str, places: int = 6) -> str:
    """Exact (cents_total / 100) / n at `places` places."""
    return (
        f"(CASE WHEN ({n}) = 0 OR ({cents_total}) IS NULL THEN NULL ELSE "
        f"(sign({cents_total}) * ((2 * abs({cents_total})::HUGEINT * {10 ** (places - 2)} + ({n}))"
        f" // (2 * ({n}))))::DECIMAL(38,0) * 0.{'0' * (places - 1)}1 END)"
    )


def ci(expr: str) -> str:
    """Case- and accent-insensitive comparison key."""
    return f"lower(strip_accents({expr}))"
