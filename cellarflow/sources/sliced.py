"""Tables stored in slices, such as years or months, so that a change rewrites only the slices it touches.

Every slice is a folder of its own. A small versioned table lists the folders that make up the
current table; a write adds new folders for the changed slices and then publishes a new list, in
which all other slices keep their folders. Readers see the old or the new list, never a mix.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarflow.sources.warehouse import Warehouse

# Slice numbers of the rows of a table; rows without a year or month are in slice 0.
BY_YEAR = "int(coalesce(year, 0))"
BY_MONTH = "int(coalesce(100 * year + month, 0))"


class SlicedTable:
    """A table stored in a folder for each value of ``slice_by``, an integer SQL expression."""

    def __init__(self, warehouse: Warehouse, name: str, slice_by: str):
        self.warehouse, self.name, self.slice_by = warehouse, name, slice_by
        self._list = f"{name}_slices"

    def _entries(self) -> list:
        return self.warehouse.read(self._list).collect()

    def exists(self) -> bool:
        return self.warehouse.exists(self._list)

    @property
    def tag(self) -> int | None:
        """The tag of the last write."""
        entry = self.warehouse.current(self._list)
        return entry and entry["tag"]

    def folders(self) -> dict[int, str]:
        """The current folder of each slice."""
        return {r.slice: r.path for r in self._entries() if r.path}

    def read(self, slices: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of ``slices``, reading no other slice's files."""
        entries = self._entries()
        schema = T.StructType.fromJson(json.loads(entries[0].schema))
        wanted = None if slices is None else set(slices)
        paths = [r.path for r in entries if r.path and (wanted is None or r.slice in wanted)]
        spark = self.warehouse.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, keep: dict[int, str] | None = None, tag: int | None = None) -> None:
        """Make ``rows``, with the folders to ``keep`` of other slices, the current table."""
        path = f"{self.warehouse.root}/{self.name}/slices-{uuid.uuid4().hex[:12]}"
        placed = rows.withColumn("slice", F.expr(self.slice_by))
        # Evens out file sizes: large slices are split over tasks, small ones share a task.
        placed.hint("rebalance", F.col("slice")).write.partitionBy("slice").parquet(path)
        written = self.warehouse.spark.read.schema(placed.schema).parquet(path).select("slice").distinct().collect()
        folders = (keep or {}) | {r.slice: f"{path}/slice={r.slice}" for r in written}
        schema = rows.schema.json()
        entries = [(number, folder, schema) for number, folder in sorted(folders.items())] or [(None, None, schema)]
        listed = self.warehouse.spark.createDataFrame(entries, "slice int, path string, schema string")
        self.warehouse.publish(self._list, listed.coalesce(1), tag=tag)

    def replace(self, slices: Iterable[int], rows: DataFrame, tag: int | None = None) -> None:
        """Replace the rows of ``slices`` by ``rows``; all other slices keep their files."""
        gone = set(slices)
        self.write(rows, {number: path for number, path in self.folders().items() if number not in gone}, tag)
