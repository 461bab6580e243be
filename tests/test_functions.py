"""Column rules: datetime shapes, surrogate keys, whitespace and exact ratios."""

import datetime as dt

import pytest

from shoplake.functions import norm, rounded_ratio
from shoplake.functions.keys import surrogate_key

T = dt.datetime(2024, 3, 7, 9, 5, 1)
T0 = dt.datetime(2024, 3, 7, 9, 5, 0)

CASES = [
    ("2024/03/07 09:05:01", T),
    ("2024/03/07 09:05:01|payload|more", T),
    ("2024-03-07T09:05:01", T),
    ("2024-03-07 09:05:01", T),
    ("3/7/2024 9:05", T0),
    ("03/07/2024 09:05", T0),
    ("2024-03-07", None),
    ("2024-03-07T09:05:01Z", None),
    ("3/7/2024 9:05:01", None),
    (" 2024-03-07 09:05:01", None),
    ("2024-03-07 09:05:01\n", None),
    ("1709802301000", None),
    ("", None),
    (None, None),
    ("2024-02-30 00:00:00", None),
    ("13/1/2024 9:05", None),
    ("2024-03-07 24:00:00", None),
]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys == ["900150983cd24fb0d6963f7d28e17f72", "900150983cd24fb0d6963f7d28e17f72", None]
    raw = df.select(surrogate_key("x", "y", binary=True)).first()[0]
    assert bytes(raw).hex() == "900150983cd24fb0d6963f7d28e17f72"


def test_norm_strips_every_kind_of_space(spark):
    df = spark.createDataFrame([("\t User@Example.COM\xa0\n",), ("In  Side",)], "s string")
    assert [r[0] for r in df.select(norm("s")).collect()] == ["user@example.com", "in  side"]


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(15001, 2), (-15001, 2), (1, 3), (2, 3), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [75.01, -75.01, 0.0, 0.01, None, None]
    pct = [r[0] for r in df.select(rounded_ratio("n", "d", 10000)).collect()]
    assert pct[:4] == [750050.0, -750050.0, 33.33, 66.67]
