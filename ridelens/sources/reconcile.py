"""Landing files whose column types or name spellings differ from file to file.

Spark reads a set of Parquet files with one schema, and a column stored as an integer in one file and
as a double in another fails that read. Files are therefore grouped by the types in their footers, each
group is read as stored and cast to the declared schema, and the groups are stacked.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.sets import union_all


def merged_schema(spark: SparkSession, paths: list[str], any_depth: bool = False) -> T.StructType | None:
    """The one schema that fits every Parquet file at ``paths``, or None if their types disagree.

    Without files at ``paths`` themselves it has no columns. Footers are read by a Spark job. Names that differ only in case count as the same column. With
    ``any_depth``, files are found in all folders below, and folder names give no columns.
    """
    reader = spark.read.option("mergeSchema", True).option("recursiveFileLookup", any_depth)
    try:
        return reader.parquet(*paths).schema
    except (PySparkException, Py4JJavaError) as error:
        # Footers are merged in Spark's own tasks, whose errors have no Python class.
        if "CANNOT_MERGE_" in str(error):
            return None
        if "UNABLE_TO_INFER_SCHEMA" in str(error) and not any_depth:
            return T.StructType([])
        raise


def files_by_types(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """The files in groups whose footers agree, each with its schema.

    A set whose types disagree is halved and tried again, so long stretches of alike files take few
    jobs. Groups of the same types are then joined wherever they lay.
    """
    groups: dict[frozenset, tuple[T.StructType, list[str]]] = {}
    waiting = [sorted(files)]
    while waiting:
        some = waiting.pop()
        schema = merged_schema(spark, some, any_depth=True)
        if schema is None:
            waiting += [some[len(some) // 2 :], some[: len(some) // 2]]
            continue
        types = frozenset((f.name.lower(), f.dataType.simpleString()) for f in schema.fields)
        groups.setdefault(types, (schema, []))[1].extend(some)
    return list(groups.values())


def as_declared(name: str, stored: T.DataType, declared: T.DataType) -> Column:
    """A stored column in its declared type; only what that type can't express becomes null.

    Whole numbers often arrive as doubles, with NaN for a missing value; a fraction is no whole number.
    """
    c = F.col(name)
    if stored == declared:
        return c
    if isinstance(stored, (T.DoubleType, T.FloatType)) and isinstance(declared, T.IntegralType):
        c = F.when(c == F.floor(c), c)
    return c.try_cast(declared)


def read_reconciled(spark: SparkSession, path: str, declared: T.StructType, month_in_path: str) -> DataFrame:
    """All Parquet files below ``path`` with the declared columns and types.

    Columns are matched by name regardless of case; a column that a file lacks is null, except for
    ``month``, which is then taken from the file's path by the pattern ``month_in_path``.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    groups = files_by_types(spark, listing.inputFiles())

    def read(schema: T.StructType, files: list[str]) -> DataFrame:
        stored = {f.name.lower(): f for f in schema.fields}
        rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*files)
        columns = []
        for field in declared.fields:
            found = stored.get(field.name.lower())
            if found is not None:
                column = as_declared(found.name, found.dataType, field.dataType)
            elif field.name == "month":
                column = F.regexp_extract(F.col("_metadata.file_path"), month_in_path, 1)
            else:
                column = F.lit(None).cast(field.dataType)
            columns.append(column.alias(field.name))
        return rows.select(*columns)

    return union_all([read(schema, files) for schema, files in groups])
