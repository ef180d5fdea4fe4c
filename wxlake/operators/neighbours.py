"""Pairs of places within a distance on the sphere, and values beside those of the places around."""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The grouped Arrow function below runs in Python workers; shipping this module by value lets them run it without the
# package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_KM = 6371.0
REGION_DEGREES = 10


def pairs_within(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """The columns of both sides and ``km`` for every two places (latitude, longitude) at most ``radius_km`` apart.

    Places are filed in the cells of a cube around the globe, as wide as the straight line through it that joins two
    points ``radius_km`` apart, and meet those of the 27 cells around them.  Cells in space know neither poles nor a
    180th meridian.  Places without a position have no partners; the same position is 0 km away.  But for the
    position, the two sides must not share column names.
    """
    straight = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = max(straight, 1e-9) * 1.000001  # Rounding must not move a pair two cells apart.

    def filed(df, lat, lon):
        placed = df.where("latitude is not null and longitude is not null").withColumns({lat: F.radians("latitude"), lon: F.radians("longitude")})
        in_space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
        return placed.drop("latitude", "longitude").withColumns({axis: F.floor(c / width) for axis, c in in_space.items()})

    near = filed(right, "lat2", "lon2")
    for axis in "xyz":
        near = near.select(*[c for c in near.columns if c != axis], F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(axis))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return filed(left, "lat", "lon").join(near, ["x", "y", "z"]).withColumn("km", km).where(F.col("km") <= radius_km).drop(
        "x", "y", "z", "lat", "lon", "lat2", "lon2")


def neighbour_pairs(stations: DataFrame, radius_km: float) -> DataFrame:
    """(station, neighbour, km) for every two different stations (id, latitude, longitude) at most ``radius_km`` apart."""
    own, other = (stations.select(F.col("id").alias(name), "latitude", "longitude") for name in ("station", "neighbour"))
    return pairs_within(own, other, radius_km).where("station <> neighbour")


def neighbour_medians(days: DataFrame, pairs: DataFrame, stations: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """(station, date, measure, value, neighbours, expected): each value of ``days`` beside the median around it that day.

    ``days`` holds a station and date once, its measures being decimal(4,1); ``pairs`` are (station, neighbour).
    Values without a neighbour's value are left out.  The stations of a region and all their neighbours meet year by
    year, so a day is sent once to each region it matters to, not once to each neighbour.
    """
    region = F.struct(*[F.floor(F.col(c) / REGION_DEGREES).alias(c) for c in ("latitude", "longitude")])
    around = pairs.groupBy("station").agg(F.collect_set("neighbour").alias("around")).join(
        stations.select(F.col("id").alias("station"), F.hash(region).alias("region")), "station")
    members = around.select("region", F.explode(F.concat("around", F.array("station"))).alias("station")).distinct()
    dated = days.withColumn("year", F.year("date"))
    values = dated.join(members, "station").select(
        *[F.col(c).alias(c) for c in ("region", "year", "station", "date")], *[(F.col(m) * 10).cast("short").alias(m) for m in measures])
    lists = dated.select("station", "year").distinct().join(around, "station").select(
        *[F.col(c).alias(c) for c in ("region", "year", "station", "around")])

    def beside(values, lists):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        missing = np.iinfo(np.int16).max
        names = pc.unique(values["station"])
        place = pc.index_in(values["station"], value_set=names).to_numpy()
        dates, day = np.unique(values["date"].cast(pa.int32()).to_numpy(), return_inverse=True)
        homes = pc.index_in(lists["station"], value_set=names).to_pylist()
        near = [pc.index_in(a.values, value_set=names).drop_null().to_numpy() for a in lists["around"]]
        found = []
        for which, m in enumerate(measures):
            grid = np.full((len(dates), len(names)), missing, np.int16)
            grid[day, place] = pc.fill_null(values[m], missing).to_numpy()
            for home, others in zip(homes, near):
                own = np.flatnonzero(grid[:, home] != missing)
                ranked = np.sort(grid[own][:, others], axis=1)
                n = (ranked != missing).sum(axis=1)
                own, ranked, n = own[n > 0], ranked[n > 0], n[n > 0]
                row = np.arange(len(own))
                low, high = ((ranked[row, k] / 10.0) * 0.5 for k in ((n - 1) // 2, n // 2)) if len(own) else (np.zeros(0),) * 2
                found.append((np.full(len(own), home), dates[own], np.full(len(own), which), grid[own, home], n, low + high))
        home, date, which, value, n, expected = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 6
        return pa.table({"station": names.take(pa.array(home)), "date": pa.array(date.astype(np.int32)).cast(pa.date32()),
                         "measure": pa.array(measures, pa.string()).take(pa.array(which)), "tenths": pa.array(value.astype(np.int16)),
                         "neighbours": pa.array(n.astype(np.int32)), "expected": pa.array(expected.astype(np.float64))})

    met = values.groupBy("region", "year").cogroup(lists.groupBy("region", "year")).applyInArrow(
        beside, "station string, date date, measure string, tenths short, neighbours int, expected double")
    value = (F.col("tenths") * F.lit("0.1").cast("decimal(1,1)")).cast("decimal(4,1)")
    return met.select("station", "date", "measure", value.alias("value"), "neighbours", "expected")
