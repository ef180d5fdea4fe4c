"""Publishing: station files in date order with a companion source map, and SQL functions."""

import datetime as dt
import gzip
import os
from decimal import Decimal

from helpers import daily, station, write_tables


def _read_gz(folder):
    return "".join(gzip.open(f"{folder}/{n}", "rt").read() for n in sorted(os.listdir(folder)) if n.endswith(".gz"))


def test_publish_daily_files(spark, scratch):
    from wxlake.plans.publish import publish_daily

    rows = [daily("daily_national", "01001", dt.date(2024, 1, d), tavg=Decimal(f"{d}.0")) for d in (3, 1, 2)]
    root = write_tables(spark, stations=[station("01001")], daily_national=rows)
    publish_daily(spark, root, scratch)
    text = _read_gz(f"{scratch}/daily/station=01001")
    assert [line.split(",")[:2] for line in text.splitlines()] == [["2024-01-01", "1.0"], ["2024-01-02", "2.0"],
                                                                   ["2024-01-03", "3.0"]]
    flags = _read_gz(f"{scratch}/daily_map/station=01001").splitlines()
    assert flags[0].split(",")[:2] == ["2024-01-01", "A"]


def test_sql_functions(spark):
    from wxlake.functions.sqlfuncs import register_sql_functions

    register_sql_functions(spark)
    r = spark.sql("SELECT wx_dew_point(20.0, 50.0) AS d, wx_oktas(18.75) AS o, "
                  "wx_mean_direction(sin(radians(350)) + sin(radians(10)), cos(radians(350)) + cos(radians(10))) AS w, "
                  "round(wx_sea_level_pressure(950.0, 15.0, 500.0), 1) AS p").first()
    assert (r.d, r.o, r.w, r.p) == (9.3, 2.0, 0.0, 1007.7)
