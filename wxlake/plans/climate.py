"""Studies of the daily and monthly products: faulty values, breaks in a record, heat waves, world temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.operators.neighbours import neighbour_medians, neighbour_pairs
from wxlake.plans.daily import export_daily
from wxlake.plans.monthly import export_monthly, export_normals
from wxlake.session import join_dimension, staged
from wxlake.sources.tables import Tables

CHECKED_MEASURES = ("tmin", "tmax")


def check_against_neighbours(spark: SparkSession, root: str, as_of=None, radius_km: float = 300.0) -> DataFrame:
    """Every daily tmin and tmax beside the median of the stations within ``radius_km`` on the same day.

    One row per station, date and measure with a value and at least one neighbour that has one too.
    """
    stations = Tables(spark, root)["stations"]
    pairs = staged(neighbour_pairs(stations, radius_km).select("station", "neighbour"), "neighbours")
    days = staged(export_daily(spark, root, as_of).select("station", "date", *CHECKED_MEASURES), "checked-days")
    return neighbour_medians(days, pairs, stations, CHECKED_MEASURES).withColumn(
        "difference", F.col("value").cast("double") - F.col("expected"))


def station_breaks(months: DataFrame, min_months: int) -> DataFrame:
    """The standard normal homogeneity test over each station's ``months`` (station, year, month, tavg)."""
    tenths = (F.col("tavg") * 10).cast("long")
    season = Window.partitionBy("station", "month")
    # In whole numbers, so that a record without any anomaly is known as such.
    scaled = months.where("tavg is not null").withColumn("size", F.count("*").over(season)).withColumn(
        "apart", tenths * F.col("size") - F.sum(tenths).over(season))
    anomalies = scaled.select("station", "year", "month", "apart", (F.col("apart") / F.col("size") / 10).alias("anomaly"))

    record = Window.partitionBy("station")
    ordered = record.orderBy("year", "month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tested = anomalies.select(
        "*", F.row_number().over(ordered).alias("k"), F.count("*").over(record).alias("n"), F.avg("anomaly").over(record).alias("mean"),
        F.stddev_samp("anomaly").over(record).alias("sd"), F.max(F.abs("apart")).over(record).alias("widest"),
        F.sum("anomaly").over(so_far).alias("before"), F.sum("anomaly").over(record).alias("all"),
        F.lead("year").over(ordered).alias("next_year"), F.lead("month").over(ordered).alias("next_month"))
    tested = tested.where((F.col("n") >= min_months) & (F.col("widest") > 0) & (F.col("k") < F.col("n")))
    k, rest = F.col("k"), F.col("n") - F.col("k")
    means = tested.withColumns({"left": F.col("before") / k, "right": (F.col("all") - F.col("before")) / rest})
    p, q = ((F.col(c) - F.col("mean")) / F.col("sd") for c in ("left", "right"))
    scored = means.withColumn("statistic", k * p * p + rest * q * q)
    # Statistics that differ by rounding only are a tie, which the earliest break wins.
    best = F.min_by(F.struct("statistic", F.col("next_year").alias("break_year"), F.col("next_month").alias("break_month"),
                             (F.col("right") - F.col("left")).alias("shift")), F.struct(-F.round("statistic", 9), "k"))
    return scored.groupBy("station").agg(F.first("n").cast("int").alias("months"), best.alias("best")).select("station", "months", "best.*")


def detect_station_breaks(spark: SparkSession, root: str, as_of=None, min_months: int = 120) -> DataFrame:
    """The most likely month at which each station's mean temperature jumps, and by how much.

    Stations with at least ``min_months`` monthly means take part, unless all their anomalies are equal.
    """
    return station_breaks(export_monthly(spark, root, as_of).select("station", "year", "month", "tavg"), min_months)


def hot_runs(days: DataFrame, normals: DataFrame, margin: float, min_days: int) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates of ``days`` (station, date, tmax) more than ``margin`` above normal."""
    warm = days.withColumn("month", F.month("date")).join(normals.select("station", "month", F.col("tmax").alias("normal")), ["station", "month"])
    hot = warm.withColumn("excess", F.col("tmax") - F.col("normal")).where(F.col("excess") > F.lit(str(margin)).cast("decimal(6,3)"))
    place = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    runs = hot.withColumn("run", F.date_sub("date", place)).groupBy("station", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"), F.max("tmax").alias("peak_tmax"),
        F.min_by("date", F.struct(-F.col("tmax"), "date")).alias("peak_date"), F.sum("excess").alias("excess"))
    return runs.where(F.col("days") >= min_days).select("station", "start_date", "end_date", "days", "peak_tmax", "peak_date",
                                                         (F.col("excess").cast("double") / F.col("days")).alias("mean_excess"))


def detect_heat_waves(spark: SparkSession, root: str, as_of=None, period: tuple[int, int] = (1961, 1990), margin: float = 5.0,
                      min_days: int = 6) -> DataFrame:
    """Each station's unbroken runs of days far warmer than the normal of their calendar month."""
    normals = export_normals(spark, root, as_of).where((F.col("start") == period[0]) & (F.col("end") == period[1]) & F.col("tmax").isNotNull())
    return hot_runs(export_daily(spark, root, as_of).select("station", "date", "tmax"), normals, margin, min_days)


CELL_DEGREES = 5


def temperature_index(months: DataFrame, stations: DataFrame, min_years: int, period: tuple[int, int] = (1961, 1990)) -> DataFrame:
    """World mean of the departures of ``months`` (station, year, month, tavg) from each station's normals over ``period``.

    Stations first share a cell of five by five degrees, and cells count by their area, so crowded regions weigh no
    more than others.  Stations without a position on Earth, and calendar months with fewer than ``min_years`` values
    in the period, are left out.
    """
    placed = stations.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        F.col("id").alias("station"),
        F.least(F.floor(F.col("latitude") / CELL_DEGREES), F.lit(90 // CELL_DEGREES - 1)).alias("row"),
        F.when(F.col("longitude") < 180, F.floor(F.col("longitude") / CELL_DEGREES)).otherwise(-180 // CELL_DEGREES).alias("column"))
    within = F.when(F.col("year").between(*period), F.col("tavg").cast("double"))
    season = Window.partitionBy("station", "month")
    known = months.where("tavg is not null").select(
        "station", "year", "month", "tavg", F.count(within).over(season).alias("years"), F.avg(within).over(season).alias("normal"))
    departures = known.where(F.col("years") >= min_years).withColumn("anomaly", F.col("tavg").cast("double") - F.col("normal"))
    cells = join_dimension(departures, placed, "station").groupBy("year", "month", "row", "column").agg(
        F.avg("anomaly").alias("anomaly"), F.count("*").alias("stations"))
    area = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES))
    return cells.groupBy("year", "month").agg((F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"),
                                              F.count("*").cast("int").alias("cells"), F.sum("stations").cast("int").alias("stations"))


def build_temperature_index(spark: SparkSession, root: str, as_of=None, min_years: int = 15) -> DataFrame:
    """How much warmer than in 1961 to 1990 the world's stations were, month by month."""
    return temperature_index(export_monthly(spark, root, as_of).select("station", "year", "month", "tavg"), Tables(spark, root)["stations"], min_years)
