"""Stores near each other, found through a grid on the globe instead of comparing all pairs.

The globe is cut into bands of latitude about as high as the radius, and every band into cells
about as wide. A store is looked up only in the few cells that its circle can reach, also across
the 180th meridian and around the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
_NUMBER = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
_POINT = rf"^POINT \({_NUMBER} {_NUMBER}\)$"


def with_coordinates(rows: DataFrame, text: str) -> DataFrame:
    """Add ``lon`` and ``lat`` in degrees from ``POINT (lon lat)``; both NULL if it can't be read so."""
    lon, lat = (F.regexp_extract(text, _POINT, i).try_cast("double") for i in (1, 2))
    readable = lon.between(-180, 180) & lat.between(-90, 90)
    return rows.withColumns({"lon": F.when(readable, lon), "lat": F.when(readable, lat)})


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance by the haversine formula, from degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


class Grid:
    """Cells for finding points within ``radius_km``."""

    def __init__(self, radius_km: float):
        # A little more than the radius, against rounding.
        self.reach = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9
        self.bands = max(1, int(180 / self.reach))

    def band(self, lat: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(self.bands - 1), F.floor((lat + 90) * self.bands / 180).cast("int")))

    def cells_in(self, band: Column) -> Column:
        """How many cells a band has: as many as fit at its end nearer to a pole, where it is shortest."""
        height = 180 / self.bands
        nearest_pole = F.least(F.lit(90.0), F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90)))
        return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(nearest_pole)) / self.reach).cast("int"))

    def cell(self, lon: Column, band: Column) -> Column:
        """The cell of a point; 180 degrees east and west are one place."""
        count = self.cells_in(band)
        return F.pmod(F.floor((lon + 180) * count / 360).cast("int"), count)

    def reached(self, lon: Column, lat: Column) -> Column:
        """An array of all (band, cell) that a circle around the point can touch, each once."""
        spread = F.sin(F.radians(F.lit(min(90.0, self.reach)))) / F.cos(F.radians(lat))
        over_pole = F.abs(lat) + self.reach >= 90
        width = F.when(over_pole, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), spread)))) + 1e-9

        def of_band(band: Column) -> Column:
            count = self.cells_in(band)
            first, last = (F.floor((lon + side * width + 180) * count / 360).cast("int") for side in (-1, 1))
            last = F.least(last, first + count - 1)
            return F.transform(F.sequence(first, last), lambda i: F.struct(band.alias("band"), F.pmod(i, count).alias("cell")))

        nearby = F.sequence(self.band(F.greatest(lat - self.reach, F.lit(-90.0))), self.band(F.least(lat + self.reach, F.lit(90.0))))
        return F.flatten(F.transform(nearby, of_band))


def near_points(points: DataFrame, radius_km: float) -> DataFrame:
    """(lon, lat, other, km) for each two different rows of ``points`` at most ``radius_km`` apart.

    ``points`` has distinct (lon, lat); ``other`` is the other row as a struct.
    """
    grid = Grid(radius_km)
    band = grid.band(F.col("lat"))
    placed = points.select(band.alias("band"), grid.cell(F.col("lon"), band).alias("cell"), F.struct(*points.columns).alias("other"))
    seeking = points.select("lon", "lat", F.explode(grid.reached(F.col("lon"), F.col("lat"))).alias("at")).select("lon", "lat", "at.*")
    km = distance_km(F.col("lon"), F.col("lat"), F.col("other.lon"), F.col("other.lat"))
    different = (F.col("lon") != F.col("other.lon")) | (F.col("lat") != F.col("other.lat"))
    return seeking.join(placed, ["band", "cell"]).where(different).select("lon", "lat", "other", km.alias("km")).where(F.col("km") <= radius_km)


def store_nearby_competition(sales: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """For each located store: how many others are within ``radius_km``, the nearest, and its share of their dollars.

    A store is where its latest readable location says (lines without a date are earliest). Stores
    at one point are summed first, so a crowded address is compared with others once.
    """
    located = with_coordinates(sales.where(F.col("store_number").isNotNull()), "store_location")
    latest = F.max(F.when(F.col("lon").isNotNull(), F.struct("date", "store_location", "lon", "lat")))
    stores = located.groupBy("store_number").agg(latest.alias("at"), F.sum("sale_dollars").alias("dollars")).where("at is not null")
    stores = stores.select("store_number", "at.lon", "at.lat", "dollars")
    points = stores.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("stores"), F.sum("dollars").alias("dollars"))
    around = near_points(points, radius_km).groupBy("lon", "lat").agg(
        F.sum("other.stores").alias("near_stores"), F.sum("other.dollars").alias("near_dollars"), F.min("km").alias("near_km")
    )
    here = points.withColumnsRenamed({"stores": "here_stores", "dollars": "here_dollars"}).join(around, ["lon", "lat"], "left")
    total = F.when(F.col("here_dollars").isNotNull() | F.col("near_dollars").isNotNull(), F.coalesce("here_dollars", F.lit(0.0)) + F.coalesce("near_dollars", F.lit(0.0)))
    return stores.join(here, ["lon", "lat"]).select(
        "store_number",
        (F.col("here_stores") - 1 + F.coalesce("near_stores", F.lit(0))).cast("bigint").alias("neighbours"),
        F.when(F.col("here_stores") > 1, F.lit(0.0)).otherwise(F.col("near_km")).alias("nearest_km"),
        F.when(total != 0, F.col("dollars") / total).alias("sales_share"),
    )


# Reference SQL (DuckDB dialect) that compares all pairs of stores, used by the tests.
STORE_NEARBY_COMPETITION_SQL = f"""
WITH r AS (SELECT store_number, date, store_location, sale_dollars,
                  TRY_CAST(regexp_extract(store_location, '{_POINT}', 1) AS DOUBLE) AS lon,
                  TRY_CAST(regexp_extract(store_location, '{_POINT}', 2) AS DOUBLE) AS lat
           FROM liquor_sales WHERE store_number IS NOT NULL),
p AS (SELECT store_number, lon, lat FROM (
        SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY date DESC NULLS LAST, store_location DESC) AS rn
        FROM r WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90) WHERE rn = 1),
s AS (SELECT p.*, (SELECT sum(sale_dollars) FROM r WHERE r.store_number = p.store_number) AS dollars FROM p),
d AS (SELECT a.store_number, b.store_number AS other, b.dollars AS other_dollars,
             2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM s a JOIN s b ON a.store_number <> b.store_number),
n AS (SELECT store_number, count(*) AS neighbours, min(km) AS nearest_km, sum(other_dollars) AS other_dollars
      FROM d WHERE km <= 10 GROUP BY store_number)
SELECT store_number, coalesce(neighbours, 0) AS neighbours, nearest_km,
       CASE WHEN coalesce(dollars, 0) + coalesce(other_dollars, 0) <> 0
            THEN dollars / (coalesce(dollars, 0) + coalesce(other_dollars, 0)) END AS sales_share
FROM s LEFT JOIN n USING (store_number)
"""
