"""Warehouse tables under one root folder, and the cursor log that commits them.

Layout (all Parquet, written by Spark's own writers):

* ``<root>/<table>/version=<run>/`` - dimensions are written whole as a new version per
  run (they are read while being rebuilt), facts get one version per run holding only
  the rows that run inserted;
* ``<root>/<table>/<partition>=.../`` - marts, staging tables and dimensions split by a
  hash of their key, where a run replaces only the partitions it computed (dynamic
  partition overwrite);
* ``<root>/wf_settings/`` - an append-only log of cursor rows. A table version counts
  once the cursor row naming it is written, and cursors are always written after their
  table. A run that stops half way leaves an uncommitted version that nothing reads,
  and repeating the run converges.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.config import run_stamp

CURSOR_LOG = "wf_settings"
CURSOR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entity_name", T.StringType(), False),
        T.StructField("update_ts", T.TimestampNTZType(), True),
        T.StructField("settings", T.StringType(), True),
        T.StructField("version", T.StringType(), True),
        T.StructField("written", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class Cursor:
    entity_name: str
    update_ts: _dt.datetime | None
    settings: str | None
    version: str | None


def _evenly(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Brings each partition's rows together before a write: one file for a small partition, several of a useful size for a large one."""
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because the table was never written."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Warehouse:
    """Reads and writes the tables of one warehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # cursor log -------------------------------------------------------------

    def _read_log(self) -> list[dict]:
        if self._log is None:
            try:
                log = self.spark.read.schema(CURSOR_LOG_SCHEMA).parquet(self.path(CURSOR_LOG))
                self._log = [r.asDict() for r in log.collect()]
            except AnalysisException as error:
                if not _is_missing(error):
                    raise
                self._log = []
        return self._log

    def cursor(self, entity: str) -> Cursor | None:
        rows = [r for r in self._read_log() if r["entity_name"] == entity]
        if not rows:
            return None
        last = max(rows, key=lambda r: r["written"])
        return Cursor(entity, last["update_ts"], last["settings"], last["version"])

    def cursor_ts(self, entity: str) -> _dt.datetime | None:
        c = self.cursor(entity)
        return c.update_ts if c else None

    def cursors(self) -> DataFrame:
        """Current cursor per entity, shaped like a settings table."""
        rows = []
        for entity in sorted({r["entity_name"] for r in self._read_log()}):
            c = self.cursor(entity)
            rows.append((c.entity_name, c.update_ts, c.settings))
        schema = "entity_name string, update_ts timestamp_ntz, settings string"
        return self.spark.createDataFrame(rows, schema)

    def write_cursors(self, cursors: list[Cursor]) -> None:
        """Append cursor rows; this is what commits the table versions they name."""
        if not cursors:
            return
        written = run_stamp()
        rows = [(c.entity_name, c.update_ts, c.settings, c.version, written) for c in cursors]
        self.spark.createDataFrame(rows, CURSOR_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path(CURSOR_LOG)
        )
        log = self._read_log()
        log.extend({f: v for f, v in zip(CURSOR_LOG_SCHEMA.fieldNames(), row)} for row in rows)

    def import_cursors(self, wf_settings: DataFrame) -> None:
        """Take over the cursors stored by an earlier run (a settings table)."""
        rows = wf_settings.select("entity_name", "update_ts", "settings").collect()
        self.write_cursors([Cursor(r["entity_name"], r["update_ts"], r["settings"], None) for r in rows])

    # tables ----------------------------------------------------------------

    def _versions(self, table: str) -> list[str]:
        found = [r["version"] for r in self._read_log() if r["entity_name"] == table and r["version"]]
        return list(dict.fromkeys(found))

    def read_snapshot(self, table: str, schema: T.StructType) -> DataFrame:
        """The committed version of a whole-table dimension; empty if none."""
        c = self.cursor(table)
        if c is None or not c.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/version={c.version}")

    def write_snapshot(self, table: str, df: DataFrame, partition_cols: list[str] | None = None) -> str:
        """Write a new whole version of a table; it counts once its cursor is written."""
        version = run_stamp()
        writer = (_evenly(df, partition_cols) if partition_cols else df).write.mode("errorifexists")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(f"{self.path(table)}/version={version}")
        return version

    def has_versions(self, table: str) -> bool:
        """Whether any version of the table has been committed."""
        return bool(self._versions(table))

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed versions of an append-only table; empty if none.

        The table root is read once; ``version`` is a partition column, so versions no
        cursor row names (left by a stopped run) are pruned and never read.
        """
        versions = self._versions(table)
        if not versions:
            return self.spark.createDataFrame([], schema)
        with_version = T.StructType(list(schema.fields) + [T.StructField("version", T.StringType())])
        df = self.spark.read.schema(with_version).parquet(self.path(table))
        return df.where(F.col("version").isin(versions)).drop("version")

    def version_path(self, table: str, version: str) -> str:
        return f"{self.path(table)}/version={version}"

    def append(self, table: str, df: DataFrame, partition_cols: list[str] | None = None) -> str:
        """Write rows as a new version of an append-only table."""
        return self.write_snapshot(table, df, partition_cols)

    def exists(self, table: str) -> bool:
        """Whether a partitioned table has been written."""
        try:
            self.spark.read.schema(T.StructType([T.StructField("_x", T.StringType())])).parquet(self.path(table))
            return True
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return False

    def read_partitioned(self, table: str, schema: T.StructType) -> DataFrame:
        """A partitioned table (marts, staging); empty if never written."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def overwrite_partitions(self, table: str, df: DataFrame, partition_cols: list[str]) -> None:
        """Replace only the partitions present in ``df``; other partitions stay."""
        (
            _evenly(df, partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(self.path(table))
        )

    def append_absent(self, table: str, df: DataFrame, partition_cols: list[str] | None = None) -> None:
        """Append the distinct rows that the table does not hold yet, so a repeat adds nothing."""
        stored = self.read_partitioned(table, df.schema).select(*df.columns)
        self.append_rows(table, df.subtract(stored).checkpoint(), partition_cols)

    def append_rows(self, table: str, df: DataFrame, partition_cols: list[str] | None = None) -> None:
        """Plain append (quarantine, staging pages)."""
        writer = (_evenly(df, partition_cols) if partition_cols else df).write.mode("append")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(self.path(table))

