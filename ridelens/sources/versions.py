"""Month-partitioned tables in versions.

Each version adds the months it replaces as new files and ends with a list that names, for every month,
the folder that holds it. The list is written last, as one file: until then readers find the version
before, and older versions stay readable. Months that did not change are listed again, not copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.sets import union_all

_LISTED = "month string, folder string, version int"


def _lists(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_LISTED).parquet(f"{table_dir}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LISTED)


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """The number of the newest complete version; 0 before the first."""
    return _lists(spark, table_dir).agg(F.max("version").alias("v")).first()["v"] or 0


def month_folders(spark: SparkSession, table_dir: str, version: int) -> dict[str, str]:
    """The folder of each month of a version. A version without rows lists a null month only."""
    rows = _lists(spark, table_dir).where(F.col("version") == version).collect()
    return {r["month"]: r["folder"] for r in rows if r["month"] is not None}


def write_version(rows: DataFrame, table_dir: str, months: Iterable[str]) -> int:
    """Publish a version in which the given months hold ``rows`` and all others what they held before.

    A given month without rows is left out of the new version. Of two writers that start from the same
    version, the later one fails. Returns the new version's number.
    """
    spark = rows.sparkSession
    before = latest_version(spark, table_dir)
    folder = uuid.uuid4().hex
    rows.write.partitionBy("month").parquet(f"{table_dir}/data/{folder}")
    replaced = set(months)
    listed = {m: f for m, f in month_folders(spark, table_dir, before).items() if m not in replaced}
    new = spark.read.schema(rows.schema).parquet(f"{table_dir}/data/{folder}").select("month").distinct().collect()
    listed |= {r["month"]: folder for r in new}
    entries = spark.createDataFrame(sorted(listed.items()) or [(None, None)], "month string, folder string")
    entries.coalesce(1).write.mode("error").parquet(f"{table_dir}/versions/version={before + 1}")
    return before + 1


def read_version(
    spark: SparkSession, table_dir: str, schema: T.StructType, version: int | None = None, months: Iterable[str] | None = None
) -> DataFrame:
    """The rows of a version (the newest by default), or of some of its months."""
    version = latest_version(spark, table_dir) if version is None else version
    folders = month_folders(spark, table_dir, version)
    chosen = folders.keys() if months is None else folders.keys() & set(months)
    parts = []
    for folder in sorted({folders[m] for m in chosen}):
        own = sorted(m for m in chosen if folders[m] == folder)
        parts.append(spark.read.schema(schema).parquet(f"{table_dir}/data/{folder}").where(F.col("month").isin(own)))
    names = [f.name for f in schema.fields]
    return union_all([p.select(*names) for p in parts]) if parts else spark.createDataFrame([], schema)


def changed_rows(spark: SparkSession, table_dir: str, schema: T.StructType, old: int, new: int) -> DataFrame:
    """Whole rows that one version holds more often than the other, with ``change``: 'removed' or 'added'.

    A row appears as often as its surplus. Months that both versions read from the same files are skipped.
    """
    before, after = month_folders(spark, table_dir, old), month_folders(spark, table_dir, new)
    months = [m for m in before.keys() | after.keys() if before.get(m) != after.get(m)]
    a, b = (read_version(spark, table_dir, schema, v, months) for v in (old, new))
    parts = (("removed", a.exceptAll(b)), ("added", b.exceptAll(a)))
    return union_all([rows.select(F.lit(change).alias("change"), "*") for change, rows in parts])
