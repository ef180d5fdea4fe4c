"""Unit conversions and derived measures, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnus-formula constants (Alduchov and Eskridge 1996).
MAGNUS_B = 17.625
MAGNUS_C = 243.04


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def celsius(kelvin) -> Column:
    return _col(kelvin) - F.lit(273.15)


def kmh(ms) -> Column:
    """Metres per second to kilometres per hour."""
    return _col(ms) * F.lit(3.6)


def _magnus(t: Column) -> Column:
    return F.lit(MAGNUS_B) * t / (F.lit(MAGNUS_C) + t)


def relative_humidity(temp, dwpt) -> Column:
    """Relative humidity in % from temperature and dew point (unrounded double)."""
    t = _col(temp).cast("double")
    td = _col(dwpt).cast("double")
    return F.lit(100.0) * F.exp(_magnus(td) - _magnus(t))


def dew_point(temp, rhum) -> Column:
    """Dew point in °C to 0.1, half away from zero; NULL for a missing input or rhum 0."""
    t = _col(temp).cast("double")
    rh = _col(rhum).cast("double")
    g = F.when(rh > 0, F.log(rh / F.lit(100.0))) + _magnus(t)
    return F.round(F.lit(MAGNUS_C) * g / (F.lit(MAGNUS_B) - g), 1).cast("decimal(4,1)")


def sea_level_pressure(pres, temp, altitude) -> Column:
    """Station pressure reduced to sea level (barometric formula); NULL if an input is missing."""
    p = _col(pres).cast("double")
    t = _col(temp).cast("double")
    h = _col(altitude).cast("double")
    base = F.lit(1.0) - F.lit(0.0065) * h / (t + F.lit(0.0065) * h + F.lit(273.15))
    return F.when(p.isNotNull() & (p != -999) & t.isNotNull() & h.isNotNull(),
                  p * F.pow(base, F.lit(-5.257)))


def oktas(percent) -> Column:
    """Cloud cover percent to oktas, half to even."""
    return F.rint(_col(percent).cast("double") / F.lit(12.5))


def irradiance(joule_per_cm2) -> Column:
    """J/cm² per hour to W/m², half to even."""
    return F.rint(_col(joule_per_cm2).cast("double") * F.lit(2.78))
