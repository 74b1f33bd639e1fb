"""Cleaning landing rows that arrive as a stream of monthly files.

A month's fences depend on all of its rows, but only on how many rows lie where. Each micro-batch
therefore adds its own share to a state that can be merged, and never reads the landing rows of earlier
batches again:

``trips``   the batch's rows with the first rule they fail, ordered by fare per mile within a month;
``counts``  how many of them reached the fence, per narrow bucket of fare per mile;
``days``    their number and the sums of their measures, per day and band of buckets;
``fences``  the fences of the months that the batch touched, from the counts of all batches.

The published table is the rows that passed the rules and lie within their month's latest fences, so
moving a fence rewrites no rows. Finding a fence reads the merged counts and the rows of one bucket.

A batch takes as many waiting files as make up BATCH_BYTES, since each batch has a fixed cost and reads the
counts of all earlier ones: many small files would otherwise take far longer than their rows in a few large ones.

Every part lies in a folder named after the batch. The fences are written last, as one file, and make the
batch visible: readers leave out batches without them. A stop at any point is followed by a replay with
the same batch id, which rewrites the unfinished folders or finds the batch complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelens import feeds as feeds_mod
from ridelens.feeds import Feed
from ridelens.operators import quantiles
from ridelens.plans import cleaning
from ridelens.sources import schemas, tables

# Buckets of fare per mile are about 0.1% wide; a band is BAND of them.
BUCKETS = 1000.0
BAND = 100
BATCH_BYTES = 1 << 30
COUNTS = "month string, bucket int, rows long, batch_id long"
FENCES = "month string, lower_fence double, upper_fence double, batch_id long"
QUANTILES = (quantiles.RankRequest("low", feeds_mod.FENCE_LOW_P), quantiles.RankRequest("high", feeds_mod.FENCE_HIGH_P))


def bucket(value: Column) -> Column:
    """A bucket number that never falls as the value grows; -1 for negative values."""
    return F.when(value >= 0, F.floor(F.log1p(value) * BUCKETS)).otherwise(-1).cast("int")


def landing_stream(spark: SparkSession, source: str, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
    """Landing rows read as a stream of files in arrival order, with the feed's declared schema.

    A batch holds ``files_per_batch`` files, by default about BATCH_BYTES of them and one at least.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(feed.landing_schema).option(*limit).parquet(source)


def _state(spark: SparkSession, out_dir: str, part: str, schema: str | T.StructType) -> DataFrame:
    """One part of the state over all batches; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/{part}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _fields(schema: str) -> list[T.StructField]:
    return T.StructType.fromDDL(schema).fields


def _trips(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    stored = T.StructType([*feed.clean_schema.fields, *_fields("rule string, bucket int, batch_id long")])
    return _state(spark, out_dir, "trips", stored)


def _days(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    sums = ", ".join(f"{m} double" for m in feed.measures)
    return _state(spark, out_dir, "days", f"month string, pickup_date date, band int, rows long, {sums}, batch_id long")


def _day_sums(rows: DataFrame, feed: Feed, keys: list[Column | str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(m).cast("double")).alias(m) for m in feed.measures]
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def month_fences(spark: SparkSession, out_dir: str, feed: Feed, months: list[str], last_batch: int) -> DataFrame:
    """The exact fences of the given months over all batches up to ``last_batch``.

    Only bucket counts and the values of the buckets that hold a quantile are read. A month whose rows
    all fail earlier rules has null fences.
    """
    counts = _state(spark, out_dir, "counts", COUNTS).where(F.col("month").isin(months) & (F.col("batch_id") <= last_batch))
    wanted = F.array(*[F.struct(F.lit(q.name).alias("quantile"), q.rank(F.col("rows")).alias("rank")) for q in QUANTILES])
    ranks = counts.groupBy("month").agg(F.sum("rows").alias("rows")).select("month", F.inline(wanted))
    upwards = Window.partitionBy("month").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = counts.groupBy("month", "bucket").agg(F.sum("rows").alias("rows")).withColumn("upto", F.sum("rows").over(upwards))
    holding = merged.join(ranks, "month").where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("rows") < F.col("rank")))
    found = holding.select("month", "quantile", "bucket", (F.col("rank") - F.col("upto") + F.col("rows")).alias("place")).collect()

    values = _trips(spark, out_dir, feed).where(F.col("rule").isNull() & (F.col("batch_id") <= last_batch))
    values = values.where(F.col("month").isin(months) & F.col("bucket").isin(sorted({r["bucket"] for r in found})))
    upwards = Window.partitionBy("month", "bucket").orderBy("fare_per_miles").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.groupBy("month", "bucket", "fare_per_miles").agg(F.count(F.lit(1)).alias("rows")).withColumn("upto", F.sum("rows").over(upwards))
    places = spark.createDataFrame(found, "month string, quantile string, bucket int, place long")
    picked = values.join(F.broadcast(places), ["month", "bucket"]).where(F.col("upto") >= F.col("place"))
    at = {q.name: F.min(F.when(F.col("quantile") == q.name, F.col("fare_per_miles"))) for q in QUANTILES}
    lower, upper = quantiles.fences(F.col("low"), F.col("high"), feeds_mod.FENCE_WIDTH)
    fences = picked.groupBy("month").agg(*[value.alias(name) for name, value in at.items()])
    touched = spark.createDataFrame([(m,) for m in months], "month string")
    return touched.join(fences, "month", "left").select("month", lower.alias("lower_fence"), upper.alias("upper_fence"))


def add_batch(batch: DataFrame, batch_id: int, zones: DataFrame, feed: Feed, out_dir: str) -> None:
    """Add one batch of landing rows to the state under ``out_dir``; a complete batch is left as it is."""
    spark = batch.sparkSession
    if _state(spark, out_dir, "fences", FENCES).where(F.col("batch_id") == batch_id).limit(1).count():
        return
    tagged = cleaning.tag_rules(feed, batch, zones).withColumnRenamed("_pre_rule", "rule")
    tagged = tagged.withColumn("bucket", F.when(F.col("rule").isNull(), bucket(F.col("fare_per_miles"))))
    own = f"batch_id={batch_id}"
    tagged.sortWithinPartitions("month", "fare_per_miles").write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/trips/{own}")
    stored = _trips(spark, out_dir, feed).where(F.col("batch_id") == batch_id)
    months = sorted(r["month"] for r in stored.select("month").distinct().collect())
    if not months:
        return
    passed = stored.where(F.col("rule").isNull())
    counts = passed.groupBy("month", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts/{own}")
    band = F.floor(F.col("bucket") / BAND).cast("int").alias("band")
    days = _day_sums(passed, feed, ["month", F.to_date("pickup_datetime").alias("pickup_date"), band])
    days.write.mode("overwrite").parquet(f"{out_dir}/days/{own}")
    month_fences(spark, out_dir, feed, months, batch_id).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/fences/{own}")


def start_cleaning_stream(
    spark: SparkSession,
    source: str,
    zones_path: str,
    feed: Feed,
    out_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream; state and progress live under ``out_dir``.

    With ``available_now`` it ends when it has read what is there, else it looks for new files every minute.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, tables.read_zone_lookup(spark, zones_path), feed, out_dir)

    writer = (
        landing_stream(spark, source, feed, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_fences(spark: SparkSession, out_dir: str) -> tuple[list[Row], int]:
    """Each month's newest fences and the last complete batch."""
    fences = _state(spark, out_dir, "fences", FENCES)
    newest = fences.groupBy("month").agg(F.max_by(F.struct("lower_fence", "upper_fence"), "batch_id").alias("f"), F.max("batch_id").alias("b"))
    rows = newest.select("month", "f.*", "b").collect()
    return rows, max((r["b"] for r in rows), default=-1)


def _flagged(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    """Every row of the complete batches with the first rule it fails, the fence included."""
    latest, last_batch = _latest_fences(spark, out_dir)
    fences = spark.createDataFrame([tuple(r)[:3] for r in latest], "month string, lower_fence double, upper_fence double")
    rows = _trips(spark, out_dir, feed).where(F.col("batch_id") <= last_batch).join(F.broadcast(fences), "month")
    outside = ~F.col("fare_per_miles").between(F.col("lower_fence"), F.col("upper_fence"))
    return rows.withColumn("rule", F.coalesce("rule", F.when(outside, F.lit("fence"))))


def published_cleaned(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    """The cleaned rows of all complete batches, equal to a batch cleaning of the same landing rows."""
    return _flagged(spark, out_dir, feed).where(F.col("rule").isNull()).select(*feed.clean_columns)


def published_rejected(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    """The landing rows of all complete batches that cleaning removes, with the first rule they fail."""
    rejected = _flagged(spark, out_dir, feed).where(F.col("rule").isNotNull())
    return rejected.select(*[f.name for f in schemas.REJECTED.fields])


def published_daily_means(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    """Means of every measure per pickup date over the cleaned rows, from sums kept per day and band.

    Bands that a fence cuts through are summed from their rows; no other rows are read.
    """
    latest, last_batch = _latest_fences(spark, out_dir)
    fences = spark.createDataFrame([tuple(r)[:3] for r in latest], "month string, lower_fence double, upper_fence double")
    edge = [F.floor(bucket(F.col(c)) / BAND).cast("int") for c in ("lower_fence", "upper_fence")]
    edges = fences.where("lower_fence is not null").select("month", "lower_fence", "upper_fence", edge[0].alias("low"), edge[1].alias("high"))
    days = _days(spark, out_dir, feed).where(F.col("batch_id") <= last_batch)
    whole = days.join(F.broadcast(edges), "month").where((F.col("band") > F.col("low")) & (F.col("band") < F.col("high")))
    cut = [
        (F.col("month") == r["month"]) & F.col("bucket").between(band * BAND, band * BAND + BAND - 1)
        for r in edges.collect()
        for band in {r["low"], r["high"]}
    ]
    rows = _trips(spark, out_dir, feed).where((F.col("batch_id") <= last_batch) & F.col("rule").isNull() & _any_of(cut))
    rows = rows.join(F.broadcast(edges), "month").where(F.col("fare_per_miles").between(F.col("lower_fence"), F.col("upper_fence")))
    parts = whole.select("pickup_date", "rows", *feed.measures).unionByName(_day_sums(rows, feed, [F.to_date("pickup_datetime").alias("pickup_date")]))
    total = F.sum("rows")
    return parts.groupBy("pickup_date").agg(*[(F.sum(m) / total).alias(m) for m in feed.measures])
