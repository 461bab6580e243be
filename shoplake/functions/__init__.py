"""Column expressions shared by all layers: text cleaning, money, dates and keys."""

from shoplake.functions.money import cents, from_cents, rounded_ratio, round_cents
from shoplake.functions.text import WHITESPACE, norm, trim_ws
from shoplake.functions.dates import month_start, utc_date

__all__ = [
    "WHITESPACE", "cents", "from_cents", "month_start", "norm", "round_cents",
    "rounded_ratio", "trim_ws", "utc_date",
]
