"""Coverage inventory: first and last date per station and mode (P model, H hourly, D daily,
M monthly, N normals), refreshed from the fact tables and the published products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.model import DAILY_TABLES, HOURLY_TABLES
from wxlake.operators.fusion import stack
from wxlake.session import staged
from wxlake.sources.tables import Tables

INVENTORY_KEYS = ["station", "mode"]


def stored_inventory(tables: Tables) -> DataFrame:
    """The stored inventory with one row per station and mode (copies collapse)."""
    return tables["inventory"].groupBy(*INVENTORY_KEYS).agg(F.min("start").alias("start"), F.max("end").alias("end"))


def hourly_coverage(tables: Tables) -> DataFrame:
    """Mode H over the four observation tables, mode P over the model: UTC dates of first and last time."""
    rows = stack([tables[n].select("station", "time", F.lit("P" if n == "hourly_model" else "H").alias("mode"))
                  for n in HOURLY_TABLES])
    return rows.groupBy("station", "mode").agg(F.to_date(F.min("time")).alias("start"),
                                               F.to_date(F.max("time")).alias("end"))


def replace_modes(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Computed rows replace stored rows of the same station and mode; other stored rows stay."""
    keep = stored.join(computed.select(*INVENTORY_KEYS), INVENTORY_KEYS, "left_anti")
    return keep.unionByName(computed.select("station", "mode", "start", "end"))


def refresh_inventory_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The inventory after refreshing modes H and P from the hourly tables."""
    t = Tables(spark, root)
    return replace_modes(stored_inventory(t), hourly_coverage(t))


def daily_coverage(tables: Tables) -> DataFrame:
    rows = stack([tables[n].select("station", "date") for n in DAILY_TABLES])
    return rows.groupBy("station").agg(F.min("date").alias("start"), F.max("date").alias("end"))


def refresh_inventory_daily(spark: SparkSession, root: str) -> DataFrame:
    """The inventory after widening mode D with the daily tables; a stored range never shrinks."""
    t = Tables(spark, root)
    stored = stored_inventory(t)
    d = stored.filter(F.col("mode") == "D").alias("s")
    data = daily_coverage(t).alias("n")
    widened = d.join(data, "station", "full").select(
        "station", F.lit("D").alias("mode"),
        F.least(F.col("s.start"), F.col("n.start")).alias("start"),
        F.greatest(F.col("s.end"), F.col("n.end")).alias("end"))
    return stored.filter(F.col("mode") != "D").unionByName(widened)


def product_coverage(daily: DataFrame, monthly: DataFrame, normals: DataFrame) -> DataFrame:
    """Modes D, M and N from the published products, ignoring values that came from the model."""
    def observed(df, measures, model_letter):
        vals = [F.when(~F.coalesce(F.col(f"{m}_flag").contains(model_letter), F.lit(False)), F.col(m)).alias(m)
                for m in measures]
        return df.select(*[c for c in df.columns if c not in measures and not c.endswith("_flag")], *vals) \
            .dropna(how="all", subset=list(measures))

    dm = [c for c in daily.columns if c + "_flag" in daily.columns]
    mm = [c for c in monthly.columns if c + "_flag" in monthly.columns]
    d = observed(daily, dm, "G").groupBy("station").agg(F.min("date").alias("start"), F.max("date").alias("end")) \
        .withColumn("mode", F.lit("D"))
    ms = F.make_date("year", "month", F.lit(1))
    m = observed(monthly, mm, "I").groupBy("station").agg(F.min(ms).alias("start"), F.max(ms).alias("end")) \
        .withColumn("mode", F.lit("M"))
    n = normals.groupBy("station").agg(F.make_date(F.min("start"), F.lit(1), F.lit(1)).alias("start"),
                                       F.make_date(F.max("end"), F.lit(12), F.lit(31)).alias("end")) \
        .withColumn("mode", F.lit("N"))
    return stack([d, m, n]).select("station", "mode", "start", "end")


def refresh_inventory_products(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Modes D, M and N computed from the daily, monthly and normals products, for which the hours are fused once."""
    from wxlake.plans.daily import export_daily, summed_hours
    from wxlake.plans.monthly import export_monthly, export_normals, monthly_masks

    hours = staged(summed_hours(Tables(spark, root), as_of), "summed-hours")
    months = staged(monthly_masks(spark, root, as_of, hours), "months")
    return product_coverage(export_daily(spark, root, as_of, hours), export_monthly(spark, root, as_of, months),
                            export_normals(spark, root, as_of, months))


def refresh_inventory_wide(spark: SparkSession, root: str) -> DataFrame:
    """Legacy one row per station: hourly range (model included) and daily range."""
    t = Tables(spark, root)
    h = stack([t[n].select("station", F.to_date("time").alias("hday"), F.lit(None).cast("date").alias("dday"))
               for n in HOURLY_TABLES])
    d = stack([t[n].select("station", F.lit(None).cast("date").alias("hday"), F.col("date").alias("dday"))
               for n in DAILY_TABLES])
    return h.unionByName(d).groupBy("station").agg(
        F.min("hday").alias("hourly_start"), F.max("hday").alias("hourly_end"),
        F.min("dday").alias("daily_start"), F.max("dday").alias("daily_end"))


