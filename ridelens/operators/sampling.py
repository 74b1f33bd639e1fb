"""Repeatable samples that do not depend on how the input is partitioned.

Both samplers draw from a seeded 64-bit hash of the row's content instead of
a per-partition random stream, so re-running on repartitioned input (or
after an executor is lost and a task re-runs) keeps the same rows, and all
copies of a repeated row are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.session import kept

_UNIT = float(1 << 53)


def uniform_hash(columns: Sequence[str], seed: int) -> Column:
    """A value in [0, 1) determined by the seed and the listed columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def stratified_sample(
    df: DataFrame,
    strata: str,
    fractions: Mapping[object, float] | float,
    seed: int,
    default_fraction: float = 0.0,
    key_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row with its stratum's probability, independently.

    ``fractions`` maps stratum values to probabilities (a float gives every
    stratum, null included, the same probability). Rows are keyed by the
    content of ``key_columns`` (all columns by default).
    """
    keys = list(key_columns or df.columns)
    u = uniform_hash(keys, seed)
    if isinstance(fractions, (int, float)):
        keep = u < F.lit(float(fractions))
    else:
        frac = F.lit(float(default_fraction))
        for value, p in fractions.items():
            cond = F.col(strata).isNull() if value is None else F.col(strata) == F.lit(value)
            frac = F.when(cond, F.lit(float(p))).otherwise(frac)
        keep = u < frac
    return df.where(keep)


# Rows that a first draw aims at, in multiples of the sample size.
_MARGIN = 2


def fixed_size_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) row occurrences without replacement: those with the n smallest seeded hashes.

    Equal hashes are ordered by every column. Rows above a hash limit that leaves about 2n of them never
    leave their task, so only these are written and put in order, however large the input is. Counting the
    rows needs no columns. Should copies of a row make the draw too small, the limit rises and it is repeated.
    """
    cols = df.columns
    u = uniform_hash(cols, seed)
    rows = df.count()
    limit = _MARGIN * (n + 20) / max(rows, 1)
    while True:
        drawn = kept(df if limit >= 1 else df.where(u < F.lit(limit)), "sample_candidates")
        if limit >= 1 or drawn.count() >= n:
            break
        limit *= 4
    return drawn.orderBy(u, *[F.col(c).asc_nulls_first() for c in cols]).limit(n)
