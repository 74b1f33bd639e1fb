import uuid

import pytest
from frames import assert_same_rows, run_sql
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ridelens import feeds
from ridelens.plans import analysis, cleaning
from ridelens.session import shared_folder
from ridelens.sources import schemas, tables
from ridelens.streaming import clean_stream, jobs


def _folder(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_restart_replaces_only_processed_months(spark, small_dir):
    feed = feeds.TAXI
    table = _folder(spark, "restart")
    landing = tables.read_landing(spark, tables.table_path(small_dir, feed.landing_table), feed)
    months = sorted(r["month"] for r in landing.select("month").distinct().collect())
    # made-up earlier state: one month holds rows that never went through the rules
    stale = feeds.working_frame(feed, landing.where(F.col("month") == months[0])).select(*feed.clean_columns)
    cleaned_path = cleaning.published_paths(table).cleaned_path
    stale.write.mode("overwrite").partitionBy("month").parquet(cleaned_path)
    cleaning.clean_months(spark, small_dir, feed, table, months[1:3])
    got = cleaning.read_cleaned(spark, cleaned_path, feed)
    assert got.where(F.col("month") == months[0]).count() == stale.count()
    cleaning.clean_months(spark, small_dir, feed, table)
    cleaning.clean_months(spark, small_dir, feed, table, months[:2])
    assert_same_rows(cleaning.read_cleaned(spark, cleaned_path, feed), run_sql(small_dir, cleaning.TAXI_CLEAN_SQL))


def test_processed_month_without_survivors_is_emptied(spark, small_dir):
    feed = feeds.TAXI
    table = _folder(spark, "emptied")
    cleaning.clean_months(spark, small_dir, feed, table)
    cleaning.clean_months(spark, small_dir, feed, table, ["2023-06", "1999-01"])
    got = cleaning.read_cleaned(spark, cleaning.published_paths(table).cleaned_path, feed)
    assert got.where(F.col("month") == "1999-01").count() == 0
    assert got.count() == run_sql(small_dir, cleaning.TAXI_CLEAN_SQL).shape[0]


def test_month_without_rejected_rows_replaces_the_earlier_run(spark, small_dir):
    feed = feeds.TAXI
    landing = tables.read_landing(spark, tables.table_path(small_dir, feed.landing_table), feed)
    zones = tables.read_table(spark, tables.table_path(small_dir, "taxi_zones"), schemas.ZONE_LOOKUP)
    july = landing.where(F.col("month") == "2023-07")
    valid = cleaning.Cleaning(feed, july, zones).cleaned.select("trip_id").limit(1)
    # made-up landing file: six copies of one valid trip, so that no rule and no fence rejects any
    numbers = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(6).cast("long")))
    copies = july.join(valid, "trip_id", "left_semi").dropDuplicates(["trip_id"]).withColumn("trip_id", numbers)
    for earlier in (False, True):
        table = _folder(spark, "valid-only")
        if earlier:
            cleaning.publish(cleaning.Cleaning(feed, july, zones), table)
        paths = cleaning.publish(cleaning.Cleaning(feed, copies, zones), table)
        assert cleaning.read_cleaned(spark, paths.cleaned_path, feed).count() == 6
        assert spark.read.parquet(paths.rejected_path).count() == 0
        audit = spark.read.parquet(paths.audit_path).first()
        assert (audit["before"], audit["after"]) == (6, 6)


def test_stream_resumes_without_doubling(spark, small_dir):
    feed = feeds.RIDESHARE
    out = _folder(spark, "stream")
    source = jobs.landing_source(small_dir, feed)
    zones = tables.table_path(small_dir, "taxi_zones")
    for _ in range(2):
        q = clean_stream.start_cleaning_stream(spark, source, zones, feed, out)
        q.awaitTermination()
    assert_same_rows(clean_stream.published_cleaned(spark, out, feed), run_sql(small_dir, cleaning.RIDESHARE_CLEAN_SQL))
    means = clean_stream.published_daily_means(spark, out, feed)
    assert_same_rows(means, run_sql(small_dir, analysis.RIDESHARE_DAILY_MEANS_SQL))


def test_stream_over_split_arrivals_equals_batch_cleaning(spark, small_dir):
    feed = feeds.TAXI
    landing = tables.read_landing(spark, tables.table_path(small_dir, feed.landing_table), feed)
    months = sorted(r["month"] for r in landing.select("month").distinct().collect())
    source = _folder(spark, "arrivals")
    out = _folder(spark, "arrivals-out")
    zones = tables.table_path(small_dir, "taxi_zones")

    def deliver(files):
        # Each month lands as two files (odd and even trip ids), so a month spans batches.
        for month, half in files:
            part = landing.where((F.col("month") == month) & (F.col("trip_id") % 2 == half))
            part.coalesce(1).write.parquet(f"{source}/landing/{month}-{half}")

    first = [(m, h) for m in months[:3] for h in (0, 1)] + [(months[3], 0)]
    rest = [(months[3], 1)] + [(m, h) for m in months[4:] for h in (0, 1)]
    deliver(first)
    glob = f"{source}/landing/*"
    q = clean_stream.start_cleaning_stream(spark, glob, zones, feed, out, files_per_batch=1)
    q.awaitTermination()
    deliver(rest)
    q = clean_stream.start_cleaning_stream(spark, glob, zones, feed, out, files_per_batch=1)
    q.awaitTermination()
    assert_same_rows(clean_stream.published_cleaned(spark, out, feed), run_sql(small_dir, cleaning.TAXI_CLEAN_SQL))


def test_small_files_share_a_batch(spark, small_dir, monkeypatch):
    feed = feeds.TAXI
    landing = tables.read_landing(spark, tables.table_path(small_dir, feed.landing_table), feed)
    source = _folder(spark, "small-files")
    landing.repartition(6).write.parquet(source)
    batches = []
    add = clean_stream.add_batch
    monkeypatch.setattr(clean_stream, "add_batch", lambda rows, batch_id, *rest: batches.append(batch_id) or add(rows, batch_id, *rest))
    out = _folder(spark, "small-files-out")
    clean_stream.start_cleaning_stream(spark, source, tables.table_path(small_dir, "taxi_zones"), feed, out).awaitTermination()
    assert batches == [0]
    assert_same_rows(clean_stream.published_cleaned(spark, out, feed), run_sql(small_dir, cleaning.TAXI_CLEAN_SQL))


@pytest.mark.parametrize("part", ["counts", "fences"])
def test_batch_stopped_halfway_stays_unseen_and_is_finished_later(spark, odd_dir, monkeypatch, part):
    feed = feeds.TAXI
    landing = tables.read_landing(spark, tables.table_path(odd_dir, feed.landing_table), feed)
    zones = tables.read_zone_lookup(spark, tables.table_path(odd_dir, "taxi_zones"))
    out = _folder(spark, "halfway")
    halves = [landing.where(F.col("trip_id") % 2 == k) for k in (0, 1)]
    clean_stream.add_batch(halves[0], 0, zones, feed, out)
    before = clean_stream.published_cleaned(spark, out, feed)
    want = cleaning.Cleaning(feed, halves[0], zones).cleaned
    assert before.exceptAll(want).count() == 0 and want.exceptAll(before).count() == 0

    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if f"/{part}/" in path:
            raise RuntimeError("stopped for the test")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            clean_stream.add_batch(halves[1], 1, zones, feed, out)
    still = clean_stream.published_cleaned(spark, out, feed)
    assert still.exceptAll(want).count() == 0 and want.exceptAll(still).count() == 0
    for _ in range(2):
        clean_stream.add_batch(halves[1], 1, zones, feed, out)
        assert_same_rows(clean_stream.published_cleaned(spark, out, feed), run_sql(odd_dir, cleaning.TAXI_CLEAN_SQL))
    assert_same_rows(clean_stream.published_rejected(spark, out, feed), run_sql(odd_dir, cleaning.TAXI_REJECTED_SQL))
    assert_same_rows(clean_stream.published_daily_means(spark, out, feed), run_sql(odd_dir, analysis.TAXI_DAILY_MEANS_SQL))


def test_later_batches_do_not_read_earlier_landing_rows(spark, small_dir, monkeypatch):
    feed = feeds.TAXI
    landing = tables.read_landing(spark, tables.table_path(small_dir, feed.landing_table), feed)
    zones = tables.read_zone_lookup(spark, tables.table_path(small_dir, "taxi_zones"))
    out = _folder(spark, "own-rows")
    tagged = []
    tag = cleaning.tag_rules
    monkeypatch.setattr(cleaning, "tag_rules", lambda feed, rows, zones: tagged.append(rows.count()) or tag(feed, rows, zones))
    for k in range(3):
        clean_stream.add_batch(landing.where(F.col("trip_id") % 3 == k), k, zones, feed, out)
    assert sum(tagged) == landing.count()


def test_stream_without_rows_publishes_nothing(spark):
    out = _folder(spark, "nothing")
    assert clean_stream.published_cleaned(spark, out, feeds.TAXI).count() == 0
    assert clean_stream.published_daily_means(spark, out, feeds.TAXI).count() == 0
