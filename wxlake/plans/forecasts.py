"""How far forecasts were off, and temperatures corrected by what earlier ones missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.timefn import hour_start
from wxlake.model import OBSERVATION_TABLES
from wxlake.operators.fusion import stack
from wxlake.plans.common import as_datetime, horizon_time, ts_lit
from wxlake.plans.hourly import export_hourly_obs, fused_hours
from wxlake.session import join_dimension
from wxlake.sources.archives import archive_members
from wxlake.sources.feeds.mosmix import forecast_values
from wxlake.sources.tables import Tables


def _lines(pairs: DataFrame) -> DataFrame:
    """(station, a, b, pairs): the least-squares line observed = a + b forecast through each station's pairs.

    The sums are whole numbers of tenths, so they merge across tasks without rounding.  With a single forecast
    value the line has slope 1.
    """
    x, y = (F.col(c) * 10 for c in ("forecast", "observed"))
    sums = pairs.groupBy("station").agg(F.count("*").alias("pairs"), *[
        F.sum(v.cast("long")).cast("decimal(19,0)").alias(name) for name, v in (("x", x), ("y", y), ("xx", x * x), ("xy", x * y))])
    n = F.col("pairs").cast("decimal(18,0)")
    spread = (n * F.col("xx") - F.col("x") * F.col("x")).cast("double")
    slope = F.when(spread == 0, F.lit(1.0)).otherwise((n * F.col("xy") - F.col("x") * F.col("y")).cast("double") / spread)
    return sums.withColumn("b", slope).select(
        "station", ((F.col("y").cast("double") - F.col("b") * F.col("x").cast("double")) / F.col("pairs") / 10).alias("a"), "b", "pairs")


def calibrate_forecasts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Temperature forecasts of the next ten days, corrected by each station's line through earlier forecasts and observations.

    Only hours before ``as_of`` shape the line; a station without any keeps its forecasts.
    """
    t, now = Tables(spark, root), ts_lit(as_datetime(as_of))
    hours = t["hourly_model"].where("temp is not null").groupBy("station", hour_start("time").alias("hour")).agg(
        F.min_by("temp", "time").alias("forecast"))
    observed = fused_hours(t, OBSERVATION_TABLES, F.col("time") < now).where("temp is not null")
    # One aggregation by hour brings both together.
    met = stack([hours.where(F.col("hour") < now), observed.select("station", F.col("hour_ts").alias("hour"), F.col("temp").alias("observed"))])
    pairs = met.groupBy("station", "hour").agg(F.max("forecast").alias("forecast"), F.max("observed").alias("observed")).dropna()
    coming = hours.where((F.col("hour") >= now) & (F.col("hour") <= ts_lit(horizon_time(as_of))))
    fitted = coming.join(_lines(pairs), "station", "left")
    corrected = F.coalesce(F.col("a") + F.col("b") * F.col("forecast").cast("double"), F.col("forecast").cast("double"))
    return fitted.select("station", F.col("hour").cast("timestamp_ntz").alias("time"), F.col("forecast").alias("temp"), corrected.alias("temp_calibrated"),
                         F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))


# Measures compared with observations, and the forecast element behind each.
SCORED_ELEMENTS = {"temp": "TTT", "wspd": "FF", "pres": "PPPP"}


def forecast_runs(archives: DataFrame) -> DataFrame:
    """Every landed run as (mosmix, issued, time, temp, wspd, pres), unrounded: the last value to land counts.

    ``archives`` (path, landed_at, content) holds one document each; its place is named at the end of the path.
    """
    texts = archive_members(archives).where("chosen").select(
        F.regexp_extract("path", r"_([^_/]*)\.kmz$", 1).alias("mosmix"), F.struct("landed_at", "path").alias("arrival"), F.col("text").alias("doc"))
    steps = forecast_values(texts, tuple(SCORED_ELEMENTS.values()))
    units = {"temp": F.col("TTT") - 273.15, "wspd": F.col("FF") * 3.6, "pres": F.col("PPPP") / 100}
    return steps.select("mosmix", "issued", "time", "arrival", *[v.alias(m) for m, v in units.items()]).groupBy("mosmix", "issued", "time").agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("arrival"))).alias(m) for m in units])


def score_forecast_runs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bias, mean absolute and root mean square error of forecasts per station, measure and whole days of lead time.

    Each forecast step meets the fused observation of its hour; steps before the time of issue do not count.
    """
    t = Tables(spark, root)
    lead = F.floor(F.timestamp_diff("SECOND", F.col("issued"), F.col("time")) / 86400).cast("int")
    runs = forecast_runs(t["feed_forecasts"]).where("time >= issued").select(
        "mosmix", F.to_date("time").alias("date"), F.hour("time").alias("hour"), lead.alias("lead_day"), *SCORED_ELEMENTS)
    served = t["stations"].where("mosmix is not null").select("mosmix", F.col("id").alias("station"))
    seen = export_hourly_obs(spark, root, as_of, "all").select("station", "date", "hour", *[F.col(m).cast("double").alias(f"{m}_seen") for m in SCORED_ELEMENTS])
    met = join_dimension(runs, served, "mosmix").join(seen, ["station", "date", "hour"])
    aggregates = []
    for m in SCORED_ELEMENTS:
        error = F.col(m) - F.col(f"{m}_seen")
        aggregates.append(F.struct(F.lit(m).alias("measure"), F.count(error).alias("pairs"), F.avg(error).alias("bias"),
                                   F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")))
    scores = met.groupBy("station", "lead_day").agg(F.array(*aggregates).alias("scores"))
    return scores.select("station", "lead_day", F.inline("scores")).where("pairs > 0").select(
        "station", "measure", "lead_day", "pairs", "bias", "mae", "rmse")
