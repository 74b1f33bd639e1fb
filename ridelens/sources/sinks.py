"""Writers for published tables.

``write_months`` gives the per-month replacement the cleaning jobs need: the
months being processed are replaced as a whole, months not being processed
keep their files, and a processed month without surviving rows ends up empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a dataset, replacing what was at ``path``."""
    df.write.format(file_format).mode("overwrite").save(path)


def write_months(
    df: DataFrame,
    path: str,
    processed_months: Iterable[str],
    months_with_rows: Iterable[str],
    file_format: str = "parquet",
) -> None:
    """Replace the processed months of a month-partitioned table.

    ``df`` holds the new rows of the processed months. Spark's dynamic
    partition overwrite swaps in every month that has rows and leaves all
    other month folders alone. A processed month with no rows would be left
    as it was, so it is overwritten with an empty file of the same schema.
    """
    (
        df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .save(path)
    )
    empty_months(df.sparkSession, path, df.schema, set(processed_months) - set(months_with_rows), file_format)


def empty_months(
    spark: SparkSession, path: str, schema: T.StructType, months: Iterable[str], file_format: str = "parquet"
) -> None:
    """Leave the given month partitions of a table present but without rows."""
    data_schema = T.StructType([f for f in schema.fields if f.name != "month"])
    empty = spark.createDataFrame([], data_schema)
    for month in sorted(months):
        empty.write.format(file_format).mode("overwrite").save(f"{path}/month={month}")


def read_months(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet") -> DataFrame:
    """Read a month-partitioned table back with its declared column order."""
    df = spark.read.format(file_format).schema(schema).load(path)
    return df.select(*[f.name for f in schema.fields])


def write_text_lines(df: DataFrame, path: str, column: str) -> None:
    """Write one text line per row, e.g. GeoJSON features."""
    df.select(column).write.mode("overwrite").text(path)
