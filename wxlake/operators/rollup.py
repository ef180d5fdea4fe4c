"""Gated rollups: hours to local days, days to months, months to climate normals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions.flags import bit
from wxlake.functions.timefn import days_in_month

# A wind resultant shorter than this has no direction.
CALM_RESULTANT = 1e-9


def circular_sums(deg: str) -> list[Column]:
    """Partial sums of a circular mean; they merge across partitions like any sum."""
    r = F.radians(F.col(deg).cast("double"))
    return [F.sum(F.sin(r)).alias(f"{deg}__sin"), F.sum(F.cos(r)).alias(f"{deg}__cos")]


def circular_mean(sin_sum: Column, cos_sum: Column, as_integer: bool) -> Column:
    """Mean direction in [0, 360) from summed sines and cosines, to 0.1 degree.

    With ``as_integer`` the rounded direction is floored to whole degrees.
    NULL when the resultant is too short to define a direction.
    """
    d = F.degrees(F.atan2(sin_sum, cos_sum))
    d = F.when(d < 0, d + F.lit(360.0)).otherwise(d)
    r = F.round(d, 1)
    r = F.when(r >= 360, r - F.lit(360.0)).otherwise(r)
    calm = F.sqrt(sin_sum * sin_sum + cos_sum * cos_sum) < F.lit(CALM_RESULTANT)
    out = F.floor(r).cast("int") if as_integer else r.cast("decimal(4,1)")
    return F.when(sin_sum.isNotNull() & ~calm, out)


def _round_to(c: Column, dtype: str) -> Column:
    return F.round(c, 1).cast(dtype)


def day_rollup(df: DataFrame, keys: list[str], min_count: int, with_masks: bool,
               wdir_integer: bool = True) -> DataFrame:
    """Roll rows (fused hours or one source's reports) up to one row per ``keys``.

    tavg, wspd, pres: mean; tmin, tmax: extremes of temp; prcp: sum; snow,
    wpgt: maximum; wdir: circular mean; tsun: NULL.  Each is NULL unless its
    own input has at least ``min_count`` values.  With ``with_masks`` the
    input has ``<m>__src`` source bits and the output ``<m>__mask``: the
    sources behind each value.
    """
    return gated_days(day_sums(df, keys, with_masks), keys, min_count, with_masks, wdir_integer)


def day_sums(df: DataFrame, keys: list[str], with_masks: bool) -> DataFrame:
    """What ``day_rollup`` gathers per ``keys`` before any gate: ``gated_days`` makes days of it for one ``min_count`` or several."""
    have = set(df.columns)

    def col(m):
        return F.col(m) if m in have else F.lit(None).cast("double")

    aggs = []
    for m in ("temp", "prcp", "snow", "wdir", "wspd", "wpgt", "pres"):
        aggs.append(F.count(col(m)).alias(f"n_{m}"))
        if with_masks:
            aggs.append(F.bit_or(bit(F.col(f"{m}__src"))).alias(f"{m}__bits"))
    aggs += [F.avg(col("temp")).alias("tavg"), F.min(col("temp")).alias("tmin"), F.max(col("temp")).alias("tmax"),
             F.sum(col("prcp")).alias("prcp"), F.max(col("snow")).alias("snow"), F.max(col("wpgt")).alias("wpgt"),
             F.avg(col("wspd")).alias("wspd"), F.avg(col("pres")).alias("pres")]
    if "wdir" in have:
        aggs += circular_sums("wdir")
    else:
        aggs += [F.lit(None).cast("double").alias("wdir__sin"), F.lit(None).cast("double").alias("wdir__cos")]
    return df.groupBy(*keys).agg(*aggs)


def gated_days(sums: DataFrame, keys: list[str], min_count: int, with_masks: bool, wdir_integer: bool = True) -> DataFrame:
    """The days of ``day_rollup`` from their ``day_sums``."""
    def gate(m_in: str, value: Column) -> Column:
        return F.when(F.col(f"n_{m_in}") >= min_count, value)

    out = [F.col(k) for k in keys] + [
        gate("temp", _round_to(F.col("tavg"), "decimal(4,1)")).alias("tavg"),
        gate("temp", F.col("tmin").cast("decimal(4,1)")).alias("tmin"),
        gate("temp", F.col("tmax").cast("decimal(4,1)")).alias("tmax"),
        gate("prcp", F.col("prcp").cast("decimal(6,1)")).alias("prcp"),
        gate("snow", F.col("snow").cast("int")).alias("snow"),
        gate("wdir", circular_mean(F.col("wdir__sin"), F.col("wdir__cos"), wdir_integer)).alias("wdir"),
        gate("wspd", _round_to(F.col("wspd"), "decimal(4,1)")).alias("wspd"),
        gate("wpgt", F.col("wpgt").cast("decimal(4,1)")).alias("wpgt"),
        gate("pres", _round_to(F.col("pres"), "decimal(5,1)")).alias("pres"),
        F.lit(None).cast("int").alias("tsun"),
    ]
    if with_masks:
        inputs = {"tavg": "temp", "tmin": "temp", "tmax": "temp", "prcp": "prcp", "snow": "snow",
                  "wdir": "wdir", "wspd": "wspd", "wpgt": "wpgt", "pres": "pres"}
        for m, src in inputs.items():
            out.append(gate(src, F.col(f"{src}__bits")).alias(f"{m}__mask"))
        out.append(F.lit(None).cast("int").alias("tsun__mask"))
    return sums.select(*out)


MONTH_MEANS = ("tavg", "tmin", "tmax", "wspd", "pres")
MONTH_SUMS = ("prcp", "tsun")


def month_rollup(days: DataFrame, measures, with_masks: bool, wdir_integer: bool = False) -> DataFrame:
    """Days to calendar months; a measure needs a value on every day of its month.

    Means (tavg, tmin, tmax, wspd, pres) round half away from zero to 0.1;
    prcp and tsun are sums; snow and wpgt maxima; wdir a circular mean.
    """
    d = days.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    aggs = []
    for m in measures:
        aggs.append(F.count(m).alias(f"n_{m}"))
        if m in MONTH_MEANS:
            aggs.append(F.avg(m).alias(m))
        elif m in MONTH_SUMS:
            aggs.append(F.sum(m).alias(m))
        elif m in ("snow", "wpgt"):
            aggs.append(F.max(m).alias(m))
        elif m == "wdir":
            aggs += circular_sums("wdir")
        if with_masks:
            aggs.append(F.bit_or(f"{m}__mask").alias(f"{m}__mask"))
    g = d.groupBy("station", "year", "month").agg(*aggs)
    full = days_in_month("year", "month")
    types = {"tavg": "decimal(4,1)", "tmin": "decimal(4,1)", "tmax": "decimal(4,1)", "wspd": "decimal(4,1)",
             "pres": "decimal(5,1)", "prcp": "decimal(6,1)", "tsun": "int", "snow": "int", "wpgt": "decimal(4,1)"}
    out = [F.col("station"), F.col("year"), F.col("month")]
    for m in measures:
        complete = F.col(f"n_{m}") == full
        if m == "wdir":
            v = circular_mean(F.col("wdir__sin"), F.col("wdir__cos"), wdir_integer)
        elif m in MONTH_MEANS:
            v = _round_to(F.col(m), types[m])
        else:
            v = F.col(m).cast(types[m])
        out.append(F.when(complete, v).alias(m))
        if with_masks:
            out.append(F.when(complete, F.col(f"{m}__mask")).alias(f"{m}__mask"))
    return g.select(*out)


def normal_period_ends(year: Column, first_end: int, before_year: int) -> Column:
    """Ends of the 30-year periods ``[end - 29, end]`` holding ``year``: end = first_end, +10, ...
    strictly before ``before_year``.  A year lies in at most three periods."""
    lo = F.greatest(F.lit(first_end), F.ceil(year / F.lit(10)).cast("int") * 10)
    hi = F.least(F.lit(before_year - 1), year + 29)
    seq = F.sequence(lo, F.greatest(lo, hi), F.lit(10))
    return F.filter(seq, lambda e: (e <= hi) & (e % 10 == 0) & (e >= year))


def normals_rollup(months: DataFrame, measures, before_year: int, first_end: int = 1990,
                   min_months: int = 120) -> DataFrame:
    """Per station, period and calendar month, the mean of each measure's monthly values.

    A measure is NULL for a whole station-period when it has fewer than
    ``min_months`` non-NULL months in that period.
    """
    m = months.withColumn("end", F.explode(normal_period_ends(F.col("year"), first_end, before_year)))
    m = m.withColumn("start", F.col("end") - 29)
    aggs = []
    for c in measures:
        aggs += [F.avg(c).alias(c), F.count(c).alias(f"n_{c}")]
    g = m.groupBy("station", "start", "end", "month").agg(*aggs)
    period = Window.partitionBy("station", "start", "end")
    types = {"tmin": "decimal(4,1)", "tmax": "decimal(4,1)", "prcp": "decimal(6,1)", "wspd": "decimal(4,1)",
             "pres": "decimal(5,1)", "tsun": "int", "tavg": "decimal(4,1)"}
    out = [F.col("station"), F.col("start"), F.col("end"), F.col("month")]
    for c in measures:
        v = F.round(F.col(c), 0).cast("int") if types[c] == "int" else F.round(F.col(c), 1).cast(types[c])
        out.append(F.when(F.sum(f"n_{c}").over(period) >= min_months, v).alias(c))
    return g.select(*out)
