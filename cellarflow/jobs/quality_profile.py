"""Quality counts of silver sales kept per year, so that a load counts only the years it changed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.jobs.settings import require
from cellarflow.jobs.yearly import YearlyTable, merge_by_year
from cellarflow.operators import quality
from cellarflow.sources.sliced import BY_YEAR, SlicedTable
from cellarflow.sources.warehouse import Warehouse


def yearly_profile(sales: DataFrame) -> DataFrame:
    """(year, check_name, column_name, count): rows, duplicates, missing and negative values of each year, if any."""
    counts = {("ROWS", None): F.count(F.lit(1))}
    counts |= {(quality.NULL_VALUES, f.name): quality.missing_count(f) for f in sales.schema.fields}
    counts |= {(quality.NEGATIVE_VALUES, f.name): F.count_if(F.col(f"`{f.name}`") < 0) for f in quality.numeric_fields(sales)}
    wide = sales.groupBy(F.col("year").alias("of")).agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    named = [F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"), F.col(f"c{i}").alias("count")) for i, (check, column) in enumerate(counts)]
    long = wide.select(F.col("of").alias("year"), F.explode(F.array(*named)).alias("c")).select("year", "c.*")
    repeats = quality.row_repeats(sales).groupBy("year").agg(F.sum("repeats").alias("count"))
    repeats = repeats.select("year", F.lit(quality.DUPLICATES).alias("check_name"), F.lit(None).cast("string").alias("column_name"), "count")
    return long.unionByName(repeats).where(F.col("count") > 0)


class ProfiledSales:
    """Silver sales stored by year, with the quality counts of each year beside them."""

    def __init__(self, warehouse: Warehouse, name: str = "liquor_sales_data"):
        require(warehouse=warehouse.root, name=name)
        self.sales = YearlyTable(warehouse, f"{name}_by_year")
        self.counts = SlicedTable(warehouse, f"{name}_quality", BY_YEAR)

    def _counted(self, years: Iterable[int]) -> DataFrame:
        """The counts of ``years``, each with the folder that they were taken from."""
        folders = self.sales.folders()
        listed = self.sales.warehouse.spark.createDataFrame([(y, folders.get(y)) for y in years], "_year int, folder string")
        return yearly_profile(self.sales.read(years)).join(listed, F.coalesce("year", F.lit(0)) == F.col("_year")).drop("_year")

    def start(self, sales: DataFrame) -> None:
        self.sales.write(sales)
        self.counts.write(self._counted(self.sales.folders()))

    def load(self, source: DataFrame) -> set[int]:
        """Upsert ``source``, one row per key, and count the changed years again; returns those years.

        Years whose files are not those that were counted last are counted too, so a stop between
        the upsert and the counting is made up for.
        """
        merge_by_year(self.sales, source)
        counted = {(r.year or 0): r.folder for r in self.counts.read().select("year", "folder").distinct().collect()}
        folders = self.sales.folders()
        changed = {year for year in folders.keys() | counted.keys() if folders.get(year) != counted.get(year)}
        if changed:
            self.counts.replace(changed, self._counted(changed))
        return changed

    def profile(self) -> DataFrame:
        return self.counts.read().drop("folder")
