"""Where the tables live and how they are read.

A *store* is the set of tables a deployment keeps: ``usage_store`` (facts),
``source_ledger`` (one row per published source), ``rejection_store``
(refused rows). Each table is read from one or more Parquet locations: the
initial table plus any folders that loads have appended to. Inputs that are not
part of the store (``landed_files``, ``usage_requests``, ``erasure_requests``,
``duration_corrections``) are read the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USAGE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_hash", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("source_index", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SOURCE_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("content_sha256", T.StringType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REJECTION_STORE_SCHEMA = T.StructType(
    [
        T.StructField("rejection_hash", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("source_index", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "usage_store": USAGE_STORE_SCHEMA,
    "source_ledger": SOURCE_LEDGER_SCHEMA,
    "rejection_store": REJECTION_STORE_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}

STORE_TABLES = ("usage_store", "source_ledger", "rejection_store")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of single-file Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass
class Store:
    """Parquet locations of each store table.

    ``locations[name]`` lists the initial table and the folders that loads
    append to. Folders that do not exist yet are skipped when reading, so a
    store can name its append folders before the first load writes them.
    """

    locations: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, base: str, appended: str | None = None) -> "Store":
        locations = {name: [table_path(base, name)] for name in STORE_TABLES}
        if appended:
            for name in STORE_TABLES:
                locations[name].append(f"{appended.rstrip('/')}/{name}")
        return cls(locations)

    def append_folder(self, name: str) -> str | None:
        paths = self.locations.get(name, [])
        return paths[-1] if len(paths) > 1 else None

    def _finished_loads(self, spark: SparkSession) -> list[str]:
        """``load_id`` of the loads whose ledger rows are written."""
        path = self.append_folder("source_ledger")
        if not path or not path_exists(spark, path):
            return []
        rows = spark.read.schema(SOURCE_LEDGER_SCHEMA).parquet(path)
        if "load_id" not in rows.columns:  # no load has got that far yet
            return []
        return [row[0] for row in rows.select(F.col("load_id").cast("string")).distinct().collect()]

    def read(self, spark: SparkSession, name: str, exclude_load: str | None = None) -> DataFrame:
        """Rows of table ``name``; ``exclude_load`` hides that load's own appends.

        Facts and rejections of a load are left out until its ledger rows exist.
        A load re-run under the same id must not see what its interrupted
        first attempt wrote, or it would take its own sources for old ones.
        """
        schema = SCHEMAS[name]
        frames = []
        appended = self.append_folder(name)
        for path in self.locations[name]:
            if not path_exists(spark, path):
                continue
            df = spark.read.schema(schema).parquet(path)
            if path == appended and name != "source_ledger" and "load_id" in df.columns:
                # A filter on the folders' names, so that those of other loads aren't read.
                df = df.where(F.col("load_id").cast("string").isin(self._finished_loads(spark)))
            if path == appended and exclude_load is not None and "load_id" in df.columns:
                df = df.where(df["load_id"] != exclude_load)
            frames.append(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema]))
        if not frames:
            return spark.createDataFrame([], schema)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out
