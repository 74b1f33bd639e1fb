"""Exact and approximate quantiles per group, without gathering a group in one task.

Spark's exact ``percentile``/``percentile_disc`` keep every distinct value of a
group in one aggregation buffer, which does not survive a month of a large
feed. ``exact_ranks_of`` finds exact order statistics of several columns at once:

1. one grouped pass of ``percentile_approx`` plus the group sizes brackets
   every requested rank between two sketch values;
2. one pass counts, per group, the rows below each bracket;
3. one pass emits the values inside the brackets, about 8 / accuracy of a
   group, and counts them per distinct value; a running sum over these counts
   then picks the value at the exact rank.

Rows are never copied: a row leaves the last pass only where it lies in a bracket.
When a group is so large that a bracket would still hold more than
``max_candidates`` rows (a month holding a third of a very large table), the
bracket is first narrowed by sketching its own contents on a fine grid.

Brackets are a table with a row per group that is joined to the rows, so the
number of groups has no limit either. Should a bracket ever miss its rank the
job fails instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import kept

DEFAULT_ACCURACY = 10_000
# Half-width of a bracket in units of the sketch's rank error.
_BRACKET_ERRORS = 4
# A bracket must span at least this many ranks; smaller groups are counted whole.
_MIN_BRACKET_RANKS = 64
# Largest bracket (in rows) picked from directly; larger ones are narrowed first.
MAX_CANDIDATES = 2_000_000
# Steps of the grid on which a large bracket is sketched, and grid steps kept on each side of a rank.
_GRID = 1000
_GRID_MARGIN = 2


@dataclass(frozen=True)
class RankRequest:
    """An order statistic to return under ``name``.

    kind ``nearest``: the smallest value with at least a share ``p`` of the
    rows at or below it, i.e. rank ceil(p * n).
    kind ``lower`` / ``upper``: the two values around position (n - 1) * p
    used by linear interpolation, ranks floor((n - 1) p) + 1 and + 2 (capped at n).
    """

    name: str
    p: float
    kind: str = "nearest"

    def rank(self, n: Column) -> Column:
        """The rank among ``n`` rows, in whole numbers throughout."""
        share = Fraction(str(self.p))
        if self.kind == "nearest":
            r = _divided(n * share.numerator + (share.denominator - 1), share.denominator)
        elif self.kind in ("lower", "upper"):
            r = _divided((n - 1) * share.numerator, share.denominator) + (1 if self.kind == "lower" else 2)
        else:
            raise ValueError(f"unknown rank kind {self.kind!r}")
        return F.least(F.greatest(r, F.lit(1)), n)


def _divided(number: Column, by: int) -> Column:
    """Whole-number division of a non-negative long."""
    return ((number - number % by) / by).cast("long")


def exact_ranks(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    requests: Sequence[RankRequest],
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Exact order statistics of ``value`` per group of ``keys``.

    Nulls are ignored; copies count. Returns one row per group that has a
    non-null value: the keys, ``n`` and one double column per request.
    """
    return exact_ranks_of(values, keys, [value], requests, accuracy, max_candidates).drop("column_name")


def exact_ranks_of(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    requests: Sequence[RankRequest],
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """``exact_ranks`` of several columns at once, with a row per group and column (``column_name``)."""
    group = [f"_k{i}" for i in range(max(1, len(keys)))]
    # An ungrouped request is one group with a constant key.
    key_columns = [F.col(k) for k in keys] or [F.lit(0)]
    v = rows.select(
        *[k.alias(g) for k, g in zip(key_columns, group)], *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)]
    )
    shares = sorted({r.p for r in requests})
    brackets = _brackets(v, group, len(columns), shares, accuracy, max_candidates, requests)

    def rows_with_brackets() -> DataFrame:
        return _with_brackets(v, brackets, group)

    cells = [(i, j) for i in range(len(columns)) for j in range(len(shares))]
    below = rows_with_brackets().groupBy(*group).agg(
        F.array(*[F.count_if(_below(i, c)) for c, (i, _) in enumerate(cells)]).alias("_below")
    )
    # The brackets of a column that is counted whole are all alike, so one of them will do.
    entries = F.array(
        *[
            F.when(_inside(i, c) & (F.lit(j == 0) | ~F.col("_whole")[i]), F.struct(F.lit(c).alias("cell"), F.col(f"_v{i}").alias("val")))
            for c, (i, j) in enumerate(cells)
        ]
    )
    inside = rows_with_brackets().select(*group, F.inline(F.filter(entries, lambda e: e.isNotNull())))
    upwards = Window.partitionBy(*group, "cell").orderBy("val").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = inside.groupBy(*group, "cell", "val").agg(F.count(F.lit(1)).alias("_c")).withColumn("upto", F.sum("_c").over(upwards))

    sizes = [F.struct(F.lit(i).alias("column"), F.col("_n")[i].alias("n"), F.col("_whole")[i].alias("whole")) for i in range(len(columns))]
    wanted = [
        F.struct(
            F.lit(q).alias("request"),
            (F.col("column") * len(shares) + F.when(F.col("whole"), 0).otherwise(shares.index(r.p))).alias("cell"),
            r.rank(F.col("n")).alias("rank"),
        )
        for q, r in enumerate(requests)
    ]
    # In two steps: one expression for all columns and requests would be too long to compile.
    targets = _with_brackets(below, brackets, group).select(*group, "_below", F.inline(F.array(*sizes))).where("n > 0")
    targets = targets.select(*group, "_below", "column", "n", F.inline(F.array(*wanted)))
    place = F.col("rank") - F.col("_below")[F.col("cell")]
    targets = targets.select(*group, "column", "n", "request", "cell", place.alias("place"))
    same = [targets[g].eqNullSafe(counts[g]) for g in group] + [targets["cell"] == counts["cell"]]
    picked = (
        targets.join(counts, same, "left")
        .select(*[targets[g] for g in group], "column", "n", "request", F.when((F.col("upto") >= F.col("place")) & (F.col("place") > 0), F.col("val")).alias("val"))
        .groupBy(*group, "column", "n", "request")
        .agg(F.min("val").alias("val"))
    )
    found = F.when(F.col("val").isNull(), F.raise_error(F.lit("quantile bracket missed its rank")).cast("double")).otherwise(F.col("val"))
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("column") + 1)
    out = picked.groupBy(*group, "column", "n").agg(*[F.max(F.when(F.col("request") == q, found)).alias(r.name) for q, r in enumerate(requests)])
    return kept(
        out.select(*[F.col(g).alias(k) for g, k in zip(group, keys)], names.alias("column_name"), "n", *[r.name for r in requests]), "quantiles"
    )


def _with_brackets(rows: DataFrame, brackets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows with their group's brackets. Spark broadcasts that table when its files are small enough."""
    other = brackets.withColumnsRenamed({g: f"{g}_b" for g in group})
    return rows.join(other, [F.col(g).eqNullSafe(F.col(f"{g}_b")) for g in group]).drop(*[f"{g}_b" for g in group])


def _below(column: int, cell: int) -> Column:
    return F.col(f"_v{column}") < F.col("_lo")[cell]


def _inside(column: int, cell: int) -> Column:
    x, lo, hi = F.col(f"_v{column}"), F.col("_lo")[cell], F.col("_hi")[cell]
    return x.isNotNull() & (lo.isNull() | (x >= lo)) & (hi.isNull() | (x <= hi))


def _brackets(
    v: DataFrame, group: Sequence[str], columns: int, shares: Sequence[float], accuracy: int, max_candidates: int, requests: Sequence[RankRequest]
) -> DataFrame:
    """Per group: sizes ``_n`` and whether a column is counted ``_whole``, and bounds ``_lo`` and ``_hi`` per column and share."""
    eps = 1.0 / accuracy
    delta = _BRACKET_ERRORS * eps
    probs: list[float] = []

    def place(p: float) -> int | None:
        if not eps < p < 1.0 - eps:
            return None
        probs.append(p)
        return len(probs) - 1

    bounds = [(place(p - delta), place(p + delta)) for p in shares]
    aggs = []
    for i in range(columns):
        aggs.append(F.count(f"_v{i}").alias(f"_n{i}"))
        if probs:
            aggs.append(F.percentile_approx(f"_v{i}", probs, accuracy).alias(f"_a{i}"))
    whole = [F.col(f"_n{i}") * F.lit(delta) < _MIN_BRACKET_RANKS for i in range(columns)]

    def bound(i: int, at: int | None) -> Column:
        return F.lit(None).cast("double") if at is None else F.when(~whole[i], F.col(f"_a{i}")[at])

    table = kept(
        v.groupBy(*group)
        .agg(*aggs)
        .select(
            *group,
            F.array(*[F.col(f"_n{i}") for i in range(columns)]).alias("_n"),
            F.array(*whole).alias("_whole"),
            F.array(*[bound(i, lo) for i in range(columns) for lo, _ in bounds]).alias("_lo"),
            F.array(*[bound(i, hi) for i in range(columns) for _, hi in bounds]).alias("_hi"),
        ),
        "quantile_brackets",
    )
    largest = F.max(F.array_max(F.transform(F.arrays_zip("_n", "_whole"), lambda x: F.when(x["_whole"], x["_n"]).otherwise(x["_n"] * (2 * (delta + eps))))))
    size = table.agg(largest.alias("size")).first()["size"] or 0
    while size > max_candidates:
        table = _narrowed(v, table, group, columns, shares, requests)
        # A rank keeps at most so many of the grid's steps; equal values are counted together and need no room.
        size = size * (2 * _GRID_MARGIN + 2) / _GRID
    return table


def _narrowed(v: DataFrame, brackets: DataFrame, group: Sequence[str], columns: int, shares: Sequence[float], requests: Sequence[RankRequest]) -> DataFrame:
    """Every bracket cut down to a few steps of a grid sketched from the values inside it."""
    grid = [k / _GRID for k in range(_GRID + 1)]
    cells = [(i, p) for i in range(columns) for p in shares]
    aggs = []
    for c, (i, _) in enumerate(cells):
        aggs += [
            F.percentile_approx(F.when(_inside(i, c), F.col(f"_v{i}")), grid, 20 * _GRID).alias(f"_g{c}"),
            F.count_if(_inside(i, c)).alias(f"_m{c}"),
            F.count_if(_below(i, c)).alias(f"_b{c}"),
        ]
    sketched = _with_brackets(_with_brackets(v, brackets, group).groupBy(*group).agg(*aggs), brackets, group)
    lows, highs = [], []
    for c, (i, p) in enumerate(cells):
        ranks = [r.rank(F.col("_n")[i]) for r in requests if r.p == p]
        first, last = (ranks[0], ranks[0]) if len(ranks) == 1 else (F.least(*ranks), F.greatest(*ranks))
        step = [F.floor((r - F.col(f"_b{c}")) * _GRID / F.greatest(F.col(f"_m{c}"), F.lit(1))).cast("int") for r in (first, last)]
        low, high = step[0] - _GRID_MARGIN, step[1] + _GRID_MARGIN + 1
        lows.append(F.when(low >= 0, F.get(f"_g{c}", low)).otherwise(F.col("_lo")[c]))
        highs.append(F.when(high <= _GRID, F.get(f"_g{c}", high)).otherwise(F.col("_hi")[c]))
    whole = F.transform("_whole", lambda x: F.lit(False))
    table = sketched.select(*group, "_n", whole.alias("_whole"), F.array(*lows).alias("_lo"), F.array(*highs).alias("_hi"))
    return kept(table, "quantile_brackets")


def approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``percentile_approx`` per group: each result is a present value within n / accuracy ranks."""
    keys = list(keys)
    agg = values.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def fences(low: Column, high: Column, width: float) -> tuple[Column, Column]:
    """Outlier fences ``low - width (high - low)`` and ``high + width (high - low)``."""
    spread = high - low
    return low - F.lit(width) * spread, high + F.lit(width) * spread
