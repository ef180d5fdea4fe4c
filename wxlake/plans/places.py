"""Weather at places without a station, from the stations around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators.neighbours import pairs_within
from wxlake.plans.common import date_lit, horizon_date
from wxlake.plans.daily import export_daily
from wxlake.sources.tables import Tables

# Air cools by this many degrees a metre of height.
LAPSE = 0.0065
ON_EARTH = "latitude between -90 and 90 and longitude between -180 and 180"


def place_weather(places: DataFrame, stations: DataFrame, days: DataFrame, radius_km: float) -> DataFrame:
    """Daily tmin, tmax and prcp of ``places`` as means of the ``days`` of stations around, near ones weighing more.

    A station weighs the inverse square of its distance, of at least one kilometre.  Its temperatures are moved to the
    place's altitude where both are known.  Places and stations without a position on Earth, and places whose dates
    are missing or reversed, give no rows.
    """
    wanted = places.where(ON_EARTH).where("first_date <= last_date").withColumnRenamed("altitude", "place_altitude")
    givers = stations.where(ON_EARTH).select(F.col("id").alias("station"), "latitude", "longitude", "altitude")
    drop = F.coalesce((F.col("place_altitude") - F.col("altitude")) * F.lit(LAPSE), F.lit(0.0))
    pairs = pairs_within(wanted, givers, radius_km).select(
        "place_id", "station", "first_date", "last_date", drop.alias("drop"), (1 / F.pow(F.greatest("km", F.lit(1.0)), F.lit(2.0))).alias("weight"))
    # Stations and places meet month by month, so a station with many places around or a long record is spread out.
    monthly = pairs.withColumn("month", F.explode(F.sequence(F.trunc("first_date", "month"), F.trunc("last_date", "month"), F.expr("interval 1 month"))))
    given = days.where("coalesce(tmin, tmax, prcp) is not null").select("station", "date", F.trunc("date", "month").alias("month"), *[
        F.col(m).cast("double").alias(m) for m in ("tmin", "tmax", "prcp")])
    met = given.join(monthly, ["station", "month"]).where("date between first_date and last_date")

    def mean(value, measure):
        known = F.when(F.col(measure).isNotNull(), F.col("weight"))
        return (F.sum(value * F.col("weight")) / F.sum(known)).alias(measure)

    return met.groupBy("place_id", "date").agg(mean(F.col("tmin") - F.col("drop"), "tmin"), mean(F.col("tmax") - F.col("drop"), "tmax"),
                                               mean(F.col("prcp"), "prcp"), F.count("*").cast("int").alias("stations"))


def estimate_place_weather(spark: SparkSession, root: str, as_of=None, radius_km: float = 100.0) -> DataFrame:
    """Estimated daily temperatures and rain at every place of the table ``places`` over the dates it asks for."""
    t = Tables(spark, root)
    # No day lies beyond the product's horizon, however far a place asks.
    places = t["places"].withColumn("last_date", F.when(F.col("first_date") <= F.col("last_date"), F.least("last_date", date_lit(horizon_date(as_of)))))
    return place_weather(places, t["stations"], export_daily(spark, root, as_of), radius_km)
