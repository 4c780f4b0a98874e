"""A folder of versioned Parquet tables with atomic replacement.

Plain Parquet has no transactions, and overwriting a table that the same plan reads
fails. Each write therefore goes to a fresh version folder, and only after the write
job has committed is the version recorded in the table's commit log, a folder of
small JSON files that Spark appends to. Readers resolve the newest logged version,
so they see either the old or the new contents, never a mix, and a job that fails
or stops part-way leaves the previous version current. Old versions are kept; their
retention is an operations decision.

On a catalog with a transactional table format, ``DataFrame.writeTo(...).createOrReplace()``
and ``DataFrame.mergeInto`` do the same natively.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "version long, path string, row_count long, committed_at timestamp, tag long"


@dataclass(frozen=True)
class Published:
    """What a table write produced."""

    table_name: str
    version: int
    path: str
    row_count: int
    tag: int | None = None


class Warehouse:
    """Named tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this object committed itself; tables are assumed to have one writer at a time.
        self._committed: dict[str, dict] = {}
        self._missing: set[str] = set()

    def _log_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self._log_dir(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, name: str) -> dict | None:
        """The newest committed version of a table, or None when the table does not exist."""
        if name in self._committed:
            return self._committed[name]
        if name in self._missing:
            return None
        log = self._log(name)
        if log is None:
            self._missing.add(name)
            return None
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def versions(self, name: str) -> list[dict]:
        """Every committed version of a table, oldest first."""
        log = self._log(name)
        return [] if log is None else [row.asDict() for row in log.orderBy("version").collect()]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        entry = self.current(name)
        if entry is None:
            raise LookupError(f"table {name!r} does not exist in {self.root}")
        return self.spark.read.parquet(entry["path"])

    def _commit(self, name: str, version: int, path: str, row_count: int, tag: int | None = None) -> Published:
        values = {"version": version, "path": path, "row_count": row_count, "committed_at": F.current_timestamp(), "tag": F.lit(tag).cast("long")}
        # Made of literals, so that no Python worker is needed for one row.
        record = self.spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(column) for column, value in values.items()])
        record.write.mode("append").json(self._log_dir(name))
        self._committed[name] = {"version": version, "path": path, "row_count": row_count, "tag": tag}
        self._missing.discard(name)
        return Published(name, version, path, row_count, tag)

    def _next_version(self, name: str) -> int:
        entry = self.current(name)
        return 0 if entry is None else int(entry["version"]) + 1

    def publish(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: int | None = None
    ) -> Published:
        """Write ``df`` as the next version of ``name`` and make it current.

        The row count is observed during the write, so no second pass is needed. ``tag``
        is stored with the version (streaming jobs record the micro-batch it reflects).
        """
        version = self._next_version(name)
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"rows_{name}_{version}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        row_count = int(observation.get.get("rows", 0))
        return self._commit(name, version, path, row_count, tag)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table (one folder, one commit per write).

        Readers must tolerate a write being replayed, for instance by deduplicating on
        a key; :meth:`append_batch` does so itself.
        """
        df.write.mode("append").parquet(f"{self.root}/{name}/appended")

    def append_batch(self, name: str, df: DataFrame, key: str, batch_id: int) -> None:
        """Append a stream batch's rows, but for those that an earlier try of this batch has written.

        Rows are stored by ``batch_id``, a column of the table, so the check reads only the
        batch's own files.
        """
        # The schema is given, as batches without rows leave no file to infer it from.
        earlier = self.read_appended(name, T.StructType([*df.schema.fields, T.StructField("batch_id", T.LongType())]))
        if earlier is not None and any(f"/batch_id={batch_id}/" in file for file in earlier.inputFiles()):
            df = df.join(earlier.where(F.col("batch_id") == batch_id).select(key), key, "left_anti").select(df.columns)
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/{name}/appended")

    def read_appended(self, name: str, schema: str | T.StructType | None = None) -> DataFrame | None:
        """All rows appended to ``name`` so far, or None before the first append (without a schema, the first of any rows)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(f"{self.root}/{name}/appended")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def adopt(self, name: str, path: str) -> Published:
        """Make an existing Parquet dataset the current version of ``name`` without copying it."""
        row_count = self.spark.read.parquet(path).count()
        return self._commit(name, self._next_version(name), path, row_count)
