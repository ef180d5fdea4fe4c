"""SQL functions for users of ``spark.sql``: the circular-mean finisher and the unit conversions."""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, body); all are SQL temporary functions, evaluated natively.
SQL_FUNCTIONS = {
    "wx_celsius": ("k DOUBLE", "k - 273.15"),
    "wx_kmh": ("ms DOUBLE", "ms * 3.6"),
    "wx_relative_humidity": ("t DOUBLE, td DOUBLE",
                             "100.0 * exp(17.625 * td / (243.04 + td) - 17.625 * t / (243.04 + t))"),
    "wx_dew_point": ("t DOUBLE, rh DOUBLE",
                     "CASE WHEN rh > 0 THEN round(243.04 * (ln(rh / 100.0) + 17.625 * t / (243.04 + t)) / "
                     "(17.625 - (ln(rh / 100.0) + 17.625 * t / (243.04 + t))), 1) END"),
    "wx_sea_level_pressure": ("p DOUBLE, t DOUBLE, h DOUBLE",
                              "CASE WHEN p <> -999 THEN p * pow(1 - 0.0065 * h / (t + 0.0065 * h + 273.15), -5.257) END"),
    "wx_oktas": ("pct DOUBLE", "rint(pct / 12.5)"),
    "wx_irradiance": ("jcm2 DOUBLE", "rint(jcm2 * 2.78)"),
    "wx_mean_direction": ("s DOUBLE, c DOUBLE",
                          "CASE WHEN sqrt(s * s + c * c) >= 1e-9 THEN "
                          "pmod(round(pmod(degrees(atan2(s, c)), 360.0), 1), 360.0) END"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the functions as session-scoped SQL functions; returns their names.

    ``wx_mean_direction(sum(sin(radians(wdir))), sum(cos(radians(wdir))))``
    gives the circular mean of wind directions in an aggregate query.
    """
    for name, (params, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS DOUBLE RETURN {body}")
    return list(SQL_FUNCTIONS)
