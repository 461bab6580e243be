"""SQL text (DuckDB dialect) for oracle queries that restate what a job computes.

The oracle queries are written independently of the Spark plans, in plain SQL
over the raw source tables, and the tests compare the two. These helpers spell
out the shared value rules once: whitespace trimming, cents, exact ratios and
UTC calendar days.
"""

from __future__ import annotations

from shoplake.functions.text import WHITESPACE

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
VALID = "status IS NOT NULL AND status NOT IN ('cancelled', 'returned')"


def trim(x: str) -> str:
    return f"trim({x}, {WS})"


def norm(x: str) -> str:
    return f"lower(trim({x}, {WS}))"


def r2(x: str) -> str:
    """Round a double's shortest decimal form half away from zero to cents."""
    return f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(18,2)) AS DOUBLE)"


def cents(x: str) -> str:
    return f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(18,2)) * 100 AS BIGINT)"


def from_cents(x: str) -> str:
    return f"(CAST({x} AS DOUBLE) / 100)"


def ratio(n: str, d: str, scale: int = 1) -> str:
    """round(scale * n / d / 100, 2), half away from zero, NULL on a zero divisor."""
    nn = f"(CAST({n} AS HUGEINT) * {scale})"
    dd = f"CAST({d} AS HUGEINT)"
    q = f"((2 * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    return (f"(CASE WHEN {dd} = 0 THEN NULL "
            f"ELSE CAST(CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / 100 END)")


def day(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def month(x: str) -> str:
    return f"CAST(date_trunc('month', {day(x)}) AS DATE)"


def ts(x: str) -> str:
    """A stored instant as a UTC wall-clock timestamp."""
    return f"timezone('UTC', {x})"
