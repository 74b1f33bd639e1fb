"""Where jobs keep what they write.

Jobs that publish tables (cleaned trips, rejected rows, curated samples, map
layers, stream state) write below the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder holds ``DataFrame.checkpoint`` data.
Nothing here falls back to a machine-local folder: a session without that
setting is a configuration error on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so a run never replaces another run's files."""
    return f"{shared_folder(spark)}/ridelens/{job}/{uuid.uuid4().hex}"


def kept(rows: DataFrame, job: str, columns: list[str] | None = None) -> DataFrame:
    """The needed columns of ``rows``, written once and read back, for jobs that pass over them several times."""
    spark = rows.sparkSession
    table = rows.select(*(columns or rows.columns))
    folder = new_output_folder(spark, job)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
