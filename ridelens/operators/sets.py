"""Stacking frames that share column names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame], allow_missing_columns: bool = False) -> DataFrame:
    """UNION ALL by column name, keeping duplicates; numeric types are widened as Spark unions do."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing_columns), frames)
