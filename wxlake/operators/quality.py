"""Conforming feed output to a table: rounding, range validation, empty rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxlake.model import BOUNDS, GRAIN_BOUNDS, MEASURE_TYPES, VSBY_MAX, TableSpec


def valid_value(c: Column, measure: str, grain: str) -> Column:
    """The value if it is plausible, else NULL.  Visibility is clamped instead of bounded above."""
    d = c.cast("double")
    if measure == "vsby":
        return F.when(~F.isnan(d) & (d >= 0), F.least(d, F.lit(float(VSBY_MAX))))
    lo, hi = GRAIN_BOUNDS.get(grain, {}).get(measure) or BOUNDS[measure]
    return F.when(~F.isnan(d) & (d >= lo) & (d <= hi), d)


def to_storage(c: Column, measure: str) -> Column:
    """Cast a validated double to the storage type; integers round half away from zero."""
    t = MEASURE_TYPES[measure]
    if t.typeName() == "integer":
        return F.round(c, 0).cast("int")
    return c.cast(t)


def conform(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate every measure of ``spec`` present in ``df`` and cast it; absent measures become NULL."""
    cols = [F.col(k).cast(spec.schema[k].dataType).alias(k) for k in spec.keys]
    for m in spec.measures:
        if m in df.columns:
            cols.append(to_storage(valid_value(F.col(m), m, spec.grain), m).alias(m))
        else:
            cols.append(F.lit(None).cast(MEASURE_TYPES[m]).alias(m))
    cols += [F.col(k) for k in keep]
    return df.select(*cols)


def drop_empty(df: DataFrame, measures) -> DataFrame:
    """Drop rows whose measures are all NULL."""
    return df.dropna(how="all", subset=list(measures))


def core_present(df: DataFrame) -> DataFrame:
    """Keep candidate rows that carry tavg, tmin, tmax or prcp."""
    return df.dropna(how="all", subset=["tavg", "tmin", "tmax", "prcp"])
