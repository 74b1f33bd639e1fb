"""Summary statistics of trip measures: grouped means, ranges, histograms,
box-plot statistics and pairwise correlations.

Each is one or two grouped aggregations with map-side combine. What reaches
the driver is bounded by the number of measures (histogram ranges, box
fences), never by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators import quantiles


def group_means(df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str], prefix: str = "") -> DataFrame:
    """Arithmetic mean of each measure per group, as double, named ``prefix + measure``."""
    return df.groupBy(*keys).agg(*[F.avg(F.col(m).cast("double")).alias(prefix + m) for m in measures])


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form: one row per input row and listed column, values cast to double."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(list(ids), list(columns), name, value)


def column_ranges(df: DataFrame, keys: Sequence[str], columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Min and max of each column per group, long form ``(keys, column_name, min_value, max_value)``.

    One aggregation computes every minimum and maximum; the result is
    reshaped with ``inline`` so the scan is not repeated per column.
    """
    names = list(names or columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(F.col(c).cast("double")).alias(f"_min{i}"), F.max(F.col(c).cast("double")).alias(f"_max{i}")]
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(f"_min{i}").alias("min_value"), F.col(f"_max{i}").alias("max_value"))
            for i, n in enumerate(names)
        ]
    )
    return wide.select(*keys, F.inline(rows))


def match_columns(available: Sequence[str], wanted: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs (wanted name, available column) matched ignoring case; unmatched names are skipped."""
    by_lower = {c.lower(): c for c in available}
    return [(w, by_lower[w.lower()]) for w in wanted if w.lower() in by_lower]


def histograms(df: DataFrame, measures: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width histograms: ``(measure, bin, bin_lo, bin_hi, frequency)``, empty bins included.

    lo and hi are the measure's min and max (a constant column spans lo - 0.5
    to hi + 0.5). A value x falls in min(floor((x - lo) * bins / (hi - lo)), bins - 1),
    so the maximum is in the last bin. Nulls are not counted.
    """
    spark = df.sparkSession
    aggs = []
    for i, m in enumerate(measures):
        aggs += [F.min(F.col(m).cast("double")).alias(f"lo{i}"), F.max(F.col(m).cast("double")).alias(f"hi{i}")]
    stats = df.agg(*aggs).collect()[0]
    spans = {}
    for i, m in enumerate(measures):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        spans[m] = (lo, hi)
    if not spans:
        return spark.createDataFrame([], "measure string, bin int, bin_lo double, bin_hi double, frequency bigint")

    entries = []
    for m, (lo, hi) in spans.items():
        x = F.col(m).cast("double")
        b = F.least(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
        entries.append(F.struct(F.lit(m).alias("measure"), F.when(x.isNotNull(), b).alias("bin")))
    counts = (
        df.select(F.explode(F.array(*entries)).alias("_e"))
        .where(F.col("_e.bin").isNotNull())
        .groupBy(F.col("_e.measure").alias("measure"), F.col("_e.bin").alias("bin"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    grid = spark.createDataFrame(
        [(m, b, lo, hi) for m, (lo, hi) in spans.items() for b in range(bins)],
        "measure string, bin int, _lo double, _hi double",
    )
    width = F.col("_hi") - F.col("_lo")
    return grid.join(F.broadcast(counts), ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (F.col("_lo") + F.col("bin") * width / F.lit(float(bins))).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width / F.lit(float(bins))).alias("bin_hi"),
        F.coalesce(F.col("frequency"), F.lit(0).cast("long")).alias("frequency"),
    )


BOX_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower_whisker", T.DoubleType()),
        T.StructField("upper_whisker", T.DoubleType()),
        T.StructField("outliers", T.LongType()),
    ]
)


def box_summaries(df: DataFrame, measures: Sequence[str], width: float = 1.5) -> DataFrame:
    """Box-plot statistics per measure: interpolated quartiles, whiskers and outlier count.

    Quartiles interpolate linearly between order statistics (position
    (n - 1) p); whiskers are the most extreme values within ``width`` IQR of
    the quartiles; outliers lie beyond. Order statistics are exact and found
    without sorting a measure in one task.
    """
    spark = df.sparkSession
    requests = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        requests += [quantiles.RankRequest(f"{name}_a", p, "lower"), quantiles.RankRequest(f"{name}_b", p, "upper")]
    ranks = {r["column_name"]: r for r in quantiles.exact_ranks_of(df, [], measures, requests).collect()}
    quart = {}
    for m, r in ranks.items():
        n = r["n"]
        q = {}
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            h = (n - 1) * p
            frac = h - int(h)
            a, b = r[f"{name}_a"], r[f"{name}_b"]
            q[name] = a + frac * (b - a)
        quart[m] = (n, q)
    if not quart:
        return spark.createDataFrame([], BOX_SCHEMA)
    aggs = []
    fences = {}
    for i, (m, (_, q)) in enumerate(quart.items()):
        iqr = q["q3"] - q["q1"]
        lo, hi = q["q1"] - width * iqr, q["q3"] + width * iqr
        fences[m] = (lo, hi)
        x = F.col(m).cast("double")
        aggs += [
            F.min(F.when(x >= F.lit(lo), x)).alias(f"lw{i}"),
            F.max(F.when(x <= F.lit(hi), x)).alias(f"uw{i}"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"out{i}"),
        ]
    w = df.agg(*aggs).collect()[0]
    rows = []
    for i, (m, (n, q)) in enumerate(quart.items()):
        rows.append((m, n, q["q1"], q["median"], q["q3"], w[f"lw{i}"], w[f"uw{i}"], w[f"out{i}"]))
    return spark.createDataFrame(rows, BOX_SCHEMA)


def correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], complete: Sequence[str] = ()
) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, long form ``(keys, x, y, r)``.

    Pairwise deletion: each pair uses the rows where both values are present.
    r is null unless both columns vary (min < max) over those rows, so a
    constant column yields null even on the diagonal; a varying column has r = 1
    with itself.

    ``complete`` names columns known to hold no nulls (for example measures
    that cleaning requires); columns found without nulls count as complete
    too. Pairs of complete columns use the two-pass centred algorithm:
    one pass for per-group means and ranges, one pass of plain sums of
    centred products. Pairs with a column that may hold nulls use Spark's
    streaming co-moment aggregates over their common rows, where a constant
    column's variance is exactly zero. Both are free of the cancellation of
    raw sums. The aggregates have one row per group (groups must be few, e.g.
    months); they are reshaped into pairs on the driver.
    """
    cols = list(columns)
    declared = set(complete)
    spark = df.sparkSession
    keys = list(keys)

    # Pass 1: size, means, ranges and non-null counts; a column without nulls in
    # any group is complete as well.
    first_aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        x = F.col(c).cast("double")
        first_aggs += [
            F.avg(x).alias(f"m_{c}"),
            F.min(x).alias(f"lo_{c}"),
            F.max(x).alias(f"hi_{c}"),
            F.count(x).alias(f"nn_{c}"),
        ]
    first = (df.groupBy(*keys).agg(*first_aggs) if keys else df.agg(*first_aggs)).collect()
    stats_by_key = {tuple(r[k] for k in keys): r for r in first}
    full = [c for c in cols if c in declared or all(r[f"nn_{c}"] == r["_n"] for r in first)]

    # Pass 2: centred sums for complete pairs, co-moments for the others.
    centred = {}
    if full:
        if keys:
            means = spark.createDataFrame(
                [(*key, *[r[f"m_{c}"] for c in full]) for key, r in stats_by_key.items()],
                T.StructType(
                    [f for f in df.schema.fields if f.name in keys]
                    + [T.StructField(f"m_{c}", T.DoubleType()) for c in full]
                ),
            )
            base = df.join(F.broadcast(means), keys, "inner")
            for c in full:
                centred[c] = F.col(c).cast("double") - F.col(f"m_{c}")
        else:
            base = df
            row = first[0] if first else None
            for c in full:
                mean = row[f"m_{c}"] if row is not None and row[f"m_{c}"] is not None else 0.0
                centred[c] = F.col(c).cast("double") - F.lit(mean)
    else:
        base = df
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            tag = f"{i}_{j}"
            if a in centred and b in centred:
                aggs.append(F.sum(centred[a] * centred[b]).alias(f"s{tag}"))
                pairs.append((i, j, tag, True))
            else:
                xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
                both = xa.isNotNull() & xb.isNotNull()
                aggs += [
                    F.covar_pop(xa, xb).alias(f"cov{tag}"),
                    F.var_pop(F.when(both, xa)).alias(f"va{tag}"),
                    F.var_pop(F.when(both, xb)).alias(f"vb{tag}"),
                    F.min(F.when(both, xa)).alias(f"loa{tag}"),
                    F.max(F.when(both, xa)).alias(f"hia{tag}"),
                    F.min(F.when(both, xb)).alias(f"lob{tag}"),
                    F.max(F.when(both, xb)).alias(f"hib{tag}"),
                ]
                pairs.append((i, j, tag, False))
    wide = (base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs)).collect()

    out = []
    for row in wide:
        key = tuple(row[k] for k in keys)
        st = stats_by_key.get(key)
        for i, j, tag, is_centred in pairs:
            a, b = cols[i], cols[j]
            if is_centred:
                varies = all(
                    st[f"lo_{c}"] is not None and st[f"lo_{c}"] < st[f"hi_{c}"] for c in (a, b)
                )
                sab, saa, sbb = row[f"s{tag}"], row[f"s{i}_{i}"], row[f"s{j}_{j}"]
                r = sab / math.sqrt(saa * sbb) if varies and saa > 0 and sbb > 0 else None
            else:
                varies = all(
                    row[lo] is not None and row[lo] < row[hi]
                    for lo, hi in ((f"loa{tag}", f"hia{tag}"), (f"lob{tag}", f"hib{tag}"))
                )
                va, vb, cov = row[f"va{tag}"], row[f"vb{tag}"], row[f"cov{tag}"]
                r = cov / math.sqrt(va * vb) if varies and va and vb else None
            if i == j:
                out.append((*key, a, a, 1.0 if varies else None))
            else:
                out.append((*key, a, b, r))
                out.append((*key, b, a, r))
    by_name = {f.name: f.dataType for f in df.schema.fields}
    schema = T.StructType(
        [T.StructField(k, by_name[k], True) for k in keys]
        + [
            T.StructField("x", T.StringType()),
            T.StructField("y", T.StringType()),
            T.StructField("r", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)
