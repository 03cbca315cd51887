"""Finished steps of a job, written to the shared folder and read back.

An executor can be lost at any time; a step that others build on is therefore
written as Parquet under the session's checkpoint folder, which every executor
reaches, instead of being kept in an executor's memory or on its disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterwise.session import configure, work_root


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """A fresh folder for the steps of one job.

    ``keep`` writes a step and returns it as read back; ``drop`` deletes a step
    that this object wrote and no later step reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        configure(spark)
        # Long texts: batches to Python are bounded by bytes as well as by rows.
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
        self.spark = spark
        self.folder = f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, step: str, **options: str) -> DataFrame:
        """``options`` are those of the Parquet writer."""
        path = f"{self.folder}/{step}"
        # The step is never computed again, so its shuffle files go as soon as it is written.
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.options(**options).parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        self._written.add(step)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *steps: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for step in steps:
            if step in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{step}")
                path.getFileSystem(conf).delete(path, True)
                self._written.discard(step)
