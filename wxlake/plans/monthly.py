"""Monthly product and climate normals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.functions.flags import bit, letters
from wxlake.model import MEASURE_TYPES, MONTHLY_LETTERS, MONTHLY_MEASURES, NORMALS_MEASURES, SOURCE_BITS
from wxlake.operators.fusion import stack
from wxlake.operators.quality import core_present, drop_empty
from wxlake.operators.rollup import month_rollup, normals_rollup
from wxlake.plans.common import as_datetime, date_lit, horizon_date
from wxlake.plans.daily import daily_masks, fuse_ranked
from wxlake.sources.tables import Tables


def month_start_ok(as_of):
    return F.make_date(F.col("year"), F.col("month"), F.lit(1)) <= date_lit(horizon_date(as_of))


def monthly_masks(spark: SparkSession, root: str, as_of=None, hours: DataFrame | None = None) -> DataFrame:
    """The monthly product with source masks instead of letters; ``hours`` may supply the ``summed_hours`` of ``root``."""
    tables = Tables(spark, root)
    days = daily_masks(spark, root, as_of, min_count=24, hours=hours)
    rebuilt = month_rollup(days, MONTHLY_MEASURES, with_masks=True)
    official = tables["monthly_global"]
    ocols = [F.col("station"), F.col("year"), F.col("month")]
    for m in MONTHLY_MEASURES:
        v = F.col(m) if m in official.columns else F.lit(None).cast(MEASURE_TYPES[m])
        ocols += [v.alias(m), F.when(v.isNotNull(), bit(SOURCE_BITS["monthly_global"])).alias(f"{m}__mask")]
    cands = stack([official.select(*ocols).withColumn("rank", F.lit(0)), rebuilt.withColumn("rank", F.lit(1))])
    cands = core_present(cands).filter(month_start_ok(as_of))
    return fuse_ranked(cands, ["station", "year", "month"], MONTHLY_MEASURES)


def export_monthly(spark: SparkSession, root: str, as_of=None, months: DataFrame | None = None) -> DataFrame:
    """Per station and month: official months (B), then months rebuilt from complete runs of
    fused days (C..I), each value with the letters of the sources behind it.

    ``months`` may supply the ``monthly_masks``, as also for ``export_normals``.
    """
    d = months if months is not None else monthly_masks(spark, root, as_of)
    cols = [F.col("station"), F.col("year"), F.col("month")]
    cols += [F.col(m).cast(MEASURE_TYPES[m]).alias(m) for m in MONTHLY_MEASURES]
    cols += [F.when(F.col(m).isNotNull(), letters(f"{m}__mask", MONTHLY_LETTERS)).alias(f"{m}_flag")
             for m in MONTHLY_MEASURES]
    return d.select(*cols)


def export_monthly_source_map(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Which sources each value of the monthly product came from: its keys and flags."""
    return export_monthly(spark, root, as_of).select("station", "year", "month", *[f"{m}_flag" for m in MONTHLY_MEASURES])


def export_normals(spark: SparkSession, root: str, as_of=None, months: DataFrame | None = None) -> DataFrame:
    """30-year monthly normals per station and period from the monthly product; official
    normals override computed values measure by measure (wspd is computed only)."""
    tables = Tables(spark, root)
    months = months if months is not None else monthly_masks(spark, root, as_of)
    months = months.select("station", "year", "month", *NORMALS_MEASURES)
    computed = normals_rollup(months, NORMALS_MEASURES, before_year=as_datetime(as_of).year)
    official = tables["normals_global"].select(
        "station", "start", "end", "month", *[F.col(m) for m in NORMALS_MEASURES if m != "wspd"])
    cands = stack([official.withColumn("rank", F.lit(0)), computed.withColumn("rank", F.lit(1))])
    keys = ["station", "start", "end", "month"]
    fused = cands.groupBy(*keys).agg(*[
        F.min_by(m, F.when(F.col(m).isNotNull(), F.col("rank"))).alias(m) for m in NORMALS_MEASURES])
    fused = fused.select(*keys, *[F.col(m).cast(MEASURE_TYPES[m]).alias(m) for m in NORMALS_MEASURES])
    return drop_empty(fused, NORMALS_MEASURES)
