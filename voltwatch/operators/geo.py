"""Geolocation of vehicle coordinates against the place gazetteer.

The nearest place has no distance cut-off, so no single grid finds it.  Places
are therefore put into grids of doubling cell size.  For each point, the finest
grid with a place in or beside the point's cell bounds how far the nearest one
can be; two grids further up, a cell and its neighbours reach beyond that bound,
so the nearest place is among theirs.  Both steps are equi-joins on cells, and
neither the gazetteer's size nor the coordinates' range is limited.  A gazetteer
of a few thousand places is broadcast instead, after a look at its size, and
searched whole, which is faster.  Coordinates are de-duplicated first, and
callers locate only the rows that need a place (confirmed alarms), not every
frame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.session import ship_with_tasks

#: Places up to which the gazetteer is broadcast.
FEW_PLACES = 20_000
#: Cell size of the finest grid in degrees, and the number of grids; the last one is a single cell.
FINEST, GRIDS = 0.05, 16
PLACE_COLUMNS = ["province", "city", "area", "region"]


def _cells(rows: DataFrame, lon: str, lat: str, grids: Column, reach: int) -> DataFrame:
    """``rows`` once for each grid and each cell at most ``reach`` cells from their own: ``grid``, ``x`` and ``y``."""
    size = F.lit(FINEST) * F.pow(F.lit(2.0), F.col("grid"))
    whole = F.col("grid") == GRIDS - 1
    near = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)])
    own = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    cells = rows.withColumn("grid", F.explode(grids)).withColumn("_step", F.explode(F.when(whole, own).otherwise(near)))
    at = lambda column, step: F.when(whole, F.lit(0.0)).otherwise(F.floor(F.col(column) / size).cast("double") + F.col(f"_step.{step}"))
    return cells.withColumns({"x": at(lon, "i"), "y": at(lat, "j")}).drop("_step")


def nearest_place_ids(points: DataFrame, places: DataFrame, lon_col: str = "lon", lat_col: str = "lat",
                      few: int = FEW_PLACES) -> DataFrame:
    """``place_id`` and ``dist2`` (squared distance in degrees) of the place nearest to each distinct point.

    Points are degree columns without nulls.  Ties go to the smallest place_id.
    Without places there are no rows.
    """
    known = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("place_id").isNotNull()).select(
        "place_id", F.col("lon").alias("_plon"), F.col("lat").alias("_plat"))
    points = points.select(lon_col, lat_col).distinct()
    some = known.limit(few + 1).toPandas()
    return _searched(points, some) if len(some) <= few else _by_grids(points, known, lon_col, lat_col)


def _searched(points: DataFrame, places: pd.DataFrame) -> DataFrame:
    """The nearest of a few places, from the distances to all of them."""
    ship_with_tasks()
    places = places.sort_values("place_id", kind="stable")
    ids, lon, lat = (places[c].to_numpy() for c in ("place_id", "_plon", "_plat"))
    rows = max(1, 4_000_000 // max(1, len(ids)))  # of points at once, so that distances take 32 MB

    def search(batches):
        for batch in batches if len(ids) else ():
            for start in range(0, len(batch), rows):
                part = batch.iloc[start:start + rows]
                dx, dy = (part.iloc[:, i].to_numpy()[:, None] - own[None, :] for i, own in enumerate((lon, lat)))
                dist2 = dx * dx + dy * dy
                best = dist2.argmin(1)
                yield part.assign(place_id=ids[best], dist2=dist2[np.arange(len(best)), best])

    return points.mapInPandas(search, ", ".join(f"`{c}` double" for c in points.columns) + ", place_id long, dist2 double")


def _by_grids(points: DataFrame, known: DataFrame, lon_col: str, lat_col: str) -> DataFrame:
    """The nearest of any number of places, by joins on cells."""
    everywhere = _cells(known, "_plon", "_plat", F.sequence(F.lit(0), F.lit(GRIDS - 1)), 1)
    cell, point = ["grid", "x", "y"], [lon_col, lat_col]
    own = _cells(points, *point, F.sequence(F.lit(0), F.lit(GRIDS - 1)), 0)
    finest = own.join(everywhere.select(*cell).distinct(), cell, "left_semi").groupBy(*point).agg(F.min("grid").alias("_finest"))
    reaching = _cells(finest, *point, F.array(F.least(F.col("_finest") + 2, F.lit(GRIDS - 1))), 0)
    dx, dy = F.col(lon_col) - F.col("_plon"), F.col(lat_col) - F.col("_plat")
    best = reaching.join(everywhere, cell).groupBy(*point).agg(F.min(F.struct((dx * dx + dy * dy).alias("dist2"), "place_id")).alias("_best"))
    return best.select(*point, "_best.place_id", "_best.dist2")


def locate(rows: DataFrame, places: DataFrame, longitude: str = "longitude",
           latitude: str = "latitude") -> DataFrame:
    """Adds place_id, province, city, area, region and dist2 to ``rows``
    from their coordinates in millionths of a degree; rows with a missing
    coordinate get nulls."""
    degrees = {"_lon": F.col(longitude) / F.lit(1e6), "_lat": F.col(latitude) / F.lit(1e6)}
    points = rows.where(F.col(longitude).isNotNull() & F.col(latitude).isNotNull()).select(
        *[c.alias(name) for name, c in degrees.items()])
    found = nearest_place_ids(points, places, "_lon", "_lat").join(places.select("place_id", *PLACE_COLUMNS), "place_id")
    return rows.withColumns(degrees).join(found, ["_lon", "_lat"], "left").drop("_lon", "_lat")


def closest_place(places: DataFrame, lon: float, lat: float) -> DataFrame:
    """The single place nearest to one point (ties to the smallest place_id)."""
    dx = F.col("lon") - F.lit(float(lon))
    dy = F.col("lat") - F.lit(float(lat))
    scored = (places.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
              .withColumn("dist2", dx * dx + dy * dy))
    return scored.orderBy("dist2", "place_id").limit(1)
