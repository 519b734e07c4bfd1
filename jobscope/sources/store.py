"""Table store: versioned Parquet tables behind catalog names, plus report views.

A table is replaced by writing a complete new version folder first and only
then pointing the catalog entry at it (``ALTER TABLE ... SET LOCATION``).  A
job that fails half-way therefore leaves the previous table readable, and a
rerun never appends to an earlier version.  Report views are defined in SQL
over the catalog names, so they follow every later rebuild.

The store lives under a shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Old versions are left in place; pruning them is a
retention decision for the operator of the cluster.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("raw", "typed", "report")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh private folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="jobscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_stamp() -> str:
    return f"{time.time_ns():x}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Catalog namespaces ``<prefix>_raw``, ``<prefix>_typed`` and ``<prefix>_report``
    whose tables are stored under ``base_uri``."""

    def __init__(self, spark: SparkSession, base_uri: str, prefix: str = "jobscope"):
        self.spark = spark
        self.base_uri = base_uri.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_session(cls, spark: SparkSession, prefix: str = "jobscope") -> "TableStore":
        return cls(spark, f"{shared_folder(spark)}/{prefix}-tables", prefix)

    # names -----------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def ensure_layers(self) -> None:
        """Create the three namespaces if missing, located under the store's folder
        (not the session's default warehouse)."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                           f"LOCATION '{self.base_uri}/catalog/{layer}.db'")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, name))

    # writes ----------------------------------------------------------------
    def version_path(self, layer: str, name: str, stamp: str | None = None) -> str:
        return f"{self.base_uri}/{layer}/{name}/{stamp or new_stamp()}"

    def write_version(self, df: DataFrame, layer: str, name: str,
                      partition_by: str | None = None, stamp: str | None = None) -> str:
        """Write ``df`` completely into a new version folder and return its path."""
        path = self.version_path(layer, name, stamp)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(path)
        return path

    def point_table(self, layer: str, name: str, path: str, schema_ddl: str | None = None) -> None:
        """Make the catalog name read ``path``; the previous version is untouched.  A version
        with other columns gets a new catalog entry, as only its location could be changed."""
        self.ensure_layers()
        table = self.qualified(layer, name)
        known = self.exists(layer, name)
        if known and schema_ddl and T.StructType.fromDDL(schema_ddl).simpleString() != self.table(layer, name).schema.simpleString():
            self.spark.sql(f"DROP TABLE {table}")  # the entry only: the files are not the catalog's
            known = False
        if known:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            columns = f"({schema_ddl}) " if schema_ddl else ""
            self.spark.sql(f"CREATE TABLE {table} {columns}USING parquet LOCATION '{path}'")

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with the rows of ``df``, only once they are completely written."""
        path = self.write_version(df, layer, name)
        self.point_table(layer, name, path, df.schema.toDDL())
        return self.table(layer, name)

    def location(self, layer: str, name: str) -> str:
        """Where the files of a table are."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def keep_table(self, layer: str, name: str, df: DataFrame, source: str) -> DataFrame:
        """The table as it stands if it was made from ``source``, else replaced with ``df``.

        ``source`` tells apart versions of the input.  The table remembers it together with its
        own place, so a table that anything else has replaced since is written again."""
        table = self.qualified(layer, name)
        if self.exists(layer, name):
            known = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
            place = self.location(layer, name)
            if known.get("jobscope.source") == f"{source} {place}" and path_exists(self.spark, place):
                return self.table(layer, name)
        self.replace_table(layer, name, df)
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('jobscope.source' = '{source} {self.location(layer, name)}')")
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    # views -----------------------------------------------------------------
    def publish_view(self, name: str, sql: str) -> None:
        """Define (or redefine) a report view computed on each read."""
        self.ensure_layers()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified('report', name)} AS {sql}")


def empty_folder_like(df: DataFrame, path: str) -> None:
    """Write a schema-only Parquet folder, so a table over no rows still reads."""
    df.limit(0).write.mode("errorifexists").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))



def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared folder and return a DataFrame
    reading it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan only once
    (``checkpoint()`` runs the plan for its count and again to write its files),
    and a lost executor costs a re-read of the written files, not a recomputation."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/jobscope-intermediate/{label}-{new_stamp()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
