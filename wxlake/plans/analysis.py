"""Analyses over the fused products and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.functions.timefn import days_in_month, hour_start, to_local
from wxlake.model import HOURLY_FUSED_MEASURES, HOURLY_TABLES
from wxlake.operators.fusion import stack
from wxlake.plans.common import horizon_time, ts_lit
from wxlake.plans.daily import export_daily, station_zones
from wxlake.plans.hourly import export_hourly_all, fused_hours
from wxlake.plans.monthly import export_normals
from wxlake.session import join_dimension
from wxlake.sources.tables import Tables


def hourly_completeness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fused hours per station and local day, and whether temperature passes the 23- and 24-hour gates."""
    t = Tables(spark, root)
    fused = fused_hours(t, HOURLY_TABLES, F.col("time") <= ts_lit(horizon_time(as_of)))
    zoned = join_dimension(fused.select("station", "first_time", "temp"), station_zones(t), "station")
    days = zoned.groupBy("station", F.to_date(to_local("first_time", "tz")).alias("date")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.count("temp").cast("int").alias("temp_hours"))
    return days.select("station", "date", "hours", "temp_hours",
                       (F.col("temp_hours") >= 23).alias("pass_daily"), (F.col("temp_hours") >= 24).alias("pass_monthly"))


# What each hourly source can contribute to a day.
GATED_MEASURES = {
    "hourly_national": ("temp", "wdir", "wspd", "pres", "prcp"),
    "hourly_isd": ("temp", "wdir", "wspd", "pres", "prcp"),
    "hourly_synop": ("temp", "wdir", "wspd", "pres", "prcp", "wpgt", "snow"),
    "hourly_metar": ("temp", "wdir", "wspd", "pres"),
    "hourly_model": ("temp", "wdir", "wspd", "pres", "prcp", "wpgt"),
}


def daily_gate_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Hours with a value per station, local day, source and measure, and whether they pass the 23- and 24-hour gates.

    An hour belongs to the local day of its earliest report in any source.  Every pair of source and measure is
    one bit of a number, so all of them are counted in the same two aggregations.
    """
    t = Tables(spark, root)
    pairs = [(source, m) for source, measures in GATED_MEASURES.items() for m in measures]
    reports = []
    for source, measures in GATED_MEASURES.items():
        bits = sum((F.when(F.col(m).isNotNull(), F.lit(1 << pairs.index((source, m)))).otherwise(F.lit(0)) for m in measures),
                   F.lit(0).cast("long"))
        reports.append(t[source].where(F.col("time") <= ts_lit(horizon_time(as_of))).select("station", "time", bits.alias("given")))
    hours = stack(reports).groupBy("station", hour_start("time").alias("hour")).agg(F.min("time").alias("first"), F.bit_or("given").alias("given"))
    days = join_dimension(hours, station_zones(t), "station").groupBy("station", F.to_date(to_local("first", "tz")).alias("date")).agg(
        *[F.sum(F.getbit("given", F.lit(i))).cast("int").alias(f"n{i}") for i in range(len(pairs))])
    long = days.select("station", "date", F.explode(F.array(*[
        F.struct(F.lit(source.removeprefix("hourly_")).alias("source"), F.lit(m).alias("measure"), F.col(f"n{i}").alias("hours"))
        for i, (source, m) in enumerate(pairs)])).alias("v")).select("station", "date", "v.*")
    return long.where("hours > 0").select("*", (F.col("hours") >= 23).alias("pass_daily"), (F.col("hours") >= 24).alias("pass_monthly"))


def monthly_completeness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Days of the daily product carrying each core measure per station and month."""
    d = export_daily(spark, root, as_of)
    g = d.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.count(m).cast("int").alias(f"{m}_days") for m in ("tavg", "tmin", "tmax", "prcp")])
    full = days_in_month("year", "month")
    return g.select("station", "year", "month", full.alias("days_in_month"),
                    "tavg_days", "tmin_days", "tmax_days", "prcp_days",
                    ((F.col("tavg_days") == full) & (F.col("tmin_days") == full) & (F.col("tmax_days") == full)
                     & (F.col("prcp_days") == full)).alias("complete"))


def source_share(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How many fused hourly values each source supplied, per station and measure, and its share."""
    h = export_hourly_all(spark, root, as_of)
    long = h.select("station", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_flag").alias("flag")) for m in HOURLY_FUSED_MEASURES
    ])).alias("v")).select("station", "v.measure", "v.flag").filter(F.col("flag").isNotNull())
    counts = long.groupBy("station", "measure", "flag").agg(F.count(F.lit(1)).alias("values"))
    total = F.sum("values").over(Window.partitionBy("station", "measure"))
    return counts.select("station", "measure", "flag", "values", (F.col("values") / total).alias("share"))


SHARED_DAILY = ("tavg", "tmin", "tmax", "prcp", "snow", "wspd", "wpgt", "tsun", "cldc")


def daily_source_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Station-days where the national and GHCN daily tables both report a measure but differ.

    Both tables are stacked and grouped once by station and date, so there
    is a single shuffle and no join.
    """
    t = Tables(spark, root)
    both = stack([
        t["daily_national"].select("station", "date", F.lit(0).alias("src"), *[F.col(m).cast("double").alias(m) for m in SHARED_DAILY]),
        t["daily_ghcn"].select("station", "date", F.lit(1).alias("src"), *[F.col(m).cast("double").alias(m) for m in SHARED_DAILY]),
    ])
    aggs = []
    for m in SHARED_DAILY:
        aggs += [F.max(F.when(F.col("src") == 0, F.col(m))).alias(f"n_{m}"),
                 F.max(F.when(F.col("src") == 1, F.col(m))).alias(f"g_{m}")]
    g = both.groupBy("station", "date").agg(*aggs)
    long = g.select("station", "date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("national"), F.col(f"g_{m}").alias("ghcn"))
        for m in SHARED_DAILY])).alias("v")).select("station", "date", "v.*")
    return long.filter(F.col("national").isNotNull() & F.col("ghcn").isNotNull() & (F.col("national") != F.col("ghcn"))) \
        .withColumn("diff", F.col("national") - F.col("ghcn"))


def daily_anomalies(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily tmin and tmax departures from the station's 1991-2020 normals."""
    d = export_daily(spark, root, as_of).select("station", "date", "tmin", "tmax")
    n = export_normals(spark, root, as_of).filter((F.col("start") == 1991) & (F.col("end") == 2020)) \
        .select("station", "month", F.col("tmin").alias("n_tmin"), F.col("tmax").alias("n_tmax"))
    # The normals are a derived table (twelve rows per station and period): a plain join lets AQE
    # broadcast them from their measured size instead of computing them once more just to count them.
    j = d.withColumn("month", F.month("date")).join(n, ["station", "month"])
    out = j.select("station", "date",
                   (F.col("tmin") - F.col("n_tmin")).cast("decimal(5,1)").alias("tmin_anom"),
                   (F.col("tmax") - F.col("n_tmax")).cast("decimal(5,1)").alias("tmax_anom"))
    return out.dropna(how="all", subset=["tmin_anom", "tmax_anom"])


def _extreme(value: str, largest: bool):
    """Ordering that puts the extreme value first and, among ties, the earliest date."""
    tenths = (F.col(value) * 10).cast("long")
    key = (-tenths if largest else tenths) * F.lit(10_000_000) + F.unix_date("date").cast("long")
    return F.when(F.col(value).isNotNull(), key)


def station_extremes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Record high, record low and wettest day per station from the daily product, with dates."""
    d = export_daily(spark, root, as_of)
    return d.groupBy("station").agg(
        F.max("tmax").alias("max_tmax"), F.min_by("date", _extreme("tmax", True)).alias("max_tmax_date"),
        F.min("tmin").alias("min_tmin"), F.min_by("date", _extreme("tmin", False)).alias("min_tmin_date"),
        F.max("prcp").alias("max_prcp"), F.min_by("date", _extreme("prcp", True)).alias("max_prcp_date"))


def station_gaps(spark: SparkSession, root: str, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` missing UTC hours in each table's record of each station.

    Gaps inside a month come from a window over that month's hours only;
    gaps across months from a window over per-month first and last hours.
    No window ever spans a station's whole history, so one busy station
    cannot land in a single task.
    """
    t = Tables(spark, root)
    hours = stack([t[n].select(F.lit(n).alias("table_name"), "station", hour_start("time").alias("h"))
                   for n in HOURLY_TABLES]).distinct()
    hours = hours.withColumn("bucket", F.date_trunc("MONTH", "h"))
    within = Window.partitionBy("table_name", "station", "bucket").orderBy("h")
    inner = hours.withColumn("prev", F.lag("h").over(within)).filter(F.col("prev").isNotNull()) \
        .select("table_name", "station", F.col("prev").alias("h1"), F.col("h").alias("h2"))
    ends = hours.groupBy("table_name", "station", "bucket").agg(F.min("h").alias("first"), F.max("h").alias("last"))
    across_w = Window.partitionBy("table_name", "station").orderBy("bucket")
    across = ends.withColumn("h1", F.lag("last").over(across_w)).filter(F.col("h1").isNotNull()) \
        .select("table_name", "station", "h1", F.col("first").alias("h2"))
    pairs = inner.unionByName(across)
    missing = F.expr("timestampdiff(HOUR, h1, h2)").cast("long") - 1
    return pairs.withColumn("missing_hours", missing).filter(F.col("missing_hours") >= min_hours).select(
        "table_name", "station", (F.col("h1") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("h2") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"), "missing_hours")


def forecast_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forecast temperature error per station: model hours against national observations."""
    t = Tables(spark, root)

    def first_temp(name):
        return t[name].filter(F.col("temp").isNotNull()).groupBy("station", hour_start("time").alias("h")) \
            .agg(F.min_by("temp", "time").alias("temp"))

    pairs = first_temp("hourly_model").withColumnRenamed("temp", "fc").join(
        first_temp("hourly_national").withColumnRenamed("temp", "obs"), ["station", "h"])
    err = (F.col("fc") - F.col("obs")).cast("double")
    return pairs.groupBy("station", F.year("h").alias("year"), F.month("h").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(err).alias("bias"), F.avg(F.abs(err)).alias("mae"))


def condition_code_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fused hours per station, UTC month and weather-condition code."""
    h = export_hourly_all(spark, root, as_of).filter(F.col("coco").isNotNull())
    return h.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"), "coco") \
        .agg(F.count(F.lit(1)).alias("hours"))


def approx_reporting_stations(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct stations reporting per UTC day across all hourly sources.

    Each source builds a mergeable HLL sketch per day (map-side, no shuffle
    of station ids); the day's sketches are unioned and estimated.  Small
    counts stay exact because the sketch keeps a coupon list until it fills.
    """
    t = Tables(spark, root)
    per_source = stack([t[n].groupBy(F.to_date("time").alias("date"))
                        .agg(F.hll_sketch_agg("station", lg_k).alias("sk")) for n in HOURLY_TABLES])
    return per_source.groupBy("date").agg(F.hll_union_agg("sk").alias("sk")) \
        .select("date", F.hll_sketch_estimate("sk").alias("stations"))


def approx_temperature_quantiles(spark: SparkSession, root: str, as_of=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of fused hourly temperature per country and month."""
    t = Tables(spark, root)
    h = export_hourly_all(spark, root, as_of).filter(F.col("temp").isNotNull()).select("station", "date", "temp")
    countries = t["stations"].select(F.col("id").alias("station"), "country")
    j = join_dimension(h, countries, "station")
    g = j.groupBy("country", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("temp").alias("n"), F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return g.select("country", "year", "month", "n", *[F.col("q")[i].cast("decimal(4,1)").alias(n)
                                                         for i, n in enumerate(("p10", "p50", "p90"))])


