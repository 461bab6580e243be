"""Surrogate keys: the MD5 digest of several columns concatenated without separator.

With no separator ``("ab", "c")`` and ``("a", "bc")`` give the same key, and a NULL
in any column gives a NULL key. Both follow from plain concatenation and are kept
on purpose so keys match those made elsewhere by the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(*cols, binary: bool = False) -> Column:
    """Hex MD5 (or the 16 raw bytes) of the columns' text, concatenated."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    digest = F.md5(F.concat(*parts))
    return F.unhex(digest) if binary else digest


def add_surrogate_key(df: DataFrame, columns, output: str, binary: bool = False) -> DataFrame:
    return df.withColumn(output, surrogate_key(*columns, binary=binary))
