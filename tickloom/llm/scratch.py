"""Intermediate tables for a single operator run, stored in a directory shared by all executors."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import materialize, new_work_folder, session_settings

_CHECKPOINT_SETTINGS = {
    # Free disk space: a step's shuffle files are not needed once its output is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let AQE prefer a shuffled hash join to a sort-merge join if every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "24m",
}

# Keep row groups small: a single row can be megabytes, and readers load a whole row group at once.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchSpace:
    """A new folder under ``spark.checkpoint.dir``, removed at the end of a ``with`` block.

    Writing a step down cuts its lineage, so a lost executor costs only the running step. It also tells
    Spark the true size of a join side, and lets it split a hot join key, which it cannot do while an
    aggregate feeds the join directly.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_folder(spark, purpose)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch directory as Parquet and read it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with session_settings(self.spark, _CHECKPOINT_SETTINGS):
            df.write.options(**_SMALL_ROW_GROUPS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a checkpoint that outlives the scratch directory."""
        with session_settings(self.spark, _CHECKPOINT_SETTINGS):
            return materialize(df.select("*"))
