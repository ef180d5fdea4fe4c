"""Validation, upserts, fusion order, gates and period arithmetic on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import daily, hourly, station, ts, write_tables
from wxlake.model import TABLES
from wxlake.operators.fusion import upsert
from wxlake.operators.quality import conform, drop_empty
from wxlake.operators.rollup import normal_period_ends


def test_validation_bounds_and_visibility_clamp(spark):
    df = spark.createDataFrame([("a", ts("2024-01-01 00:00:00"), t, v) for t, v in
                                [(-100.0, -1.0), (65.0, 0.0), (65.1, 20000.0), (None, None), (float("nan"), float("nan"))]],
                               "station string, time timestamp_ntz, temp double, vsby double")
    out = conform(df, TABLES["hourly_national"]).orderBy(F.col("vsby").asc_nulls_last()).collect()
    temps = sorted([r.temp for r in out if r.temp is not None])
    assert temps == [Decimal("-100.0"), Decimal("65.0")]
    assert sorted(r.vsby for r in out if r.vsby is not None) == [0, 9999]
    assert sum(r.vsby is None for r in out) == 3


def test_row_with_only_invalid_value_is_dropped(spark):
    df = spark.createDataFrame([("a", ts("2024-01-01 00:00:00"), 70.0)], "station string, time timestamp_ntz, temp double")
    spec = TABLES["hourly_national"]
    assert drop_empty(conform(df, spec), spec.measures).count() == 0


def test_upsert_keeps_stored_value_when_new_is_null(spark):
    spec = TABLES["hourly_national"]
    schema = spec.schema
    t = ts("2024-01-01 00:00:00")
    stored = spark.createDataFrame([hourly("hourly_national", "a", t, temp=Decimal("5.0"), pres=Decimal("1010.0"))], schema)
    new = spark.createDataFrame([hourly("hourly_national", "a", t, pres=Decimal("1012.0")),
                                 hourly("hourly_national", "b", t, temp=Decimal("1.0"))], schema)
    out = {r.station: r for r in upsert(stored, new, list(spec.keys), list(spec.measures)).collect()}
    assert out["a"].temp == Decimal("5.0") and out["a"].pres == Decimal("1012.0")
    assert out["b"].temp == Decimal("1.0")


def test_upsert_is_idempotent(spark):
    spec = TABLES["hourly_isd"]
    t = ts("2024-01-01 00:00:00")
    new = spark.createDataFrame([hourly("hourly_isd", "a", t, temp=Decimal("2.0"))], spec.schema)
    empty = spark.createDataFrame([], spec.schema)
    once = upsert(empty, new, list(spec.keys), list(spec.measures))
    twice = upsert(once, new, list(spec.keys), list(spec.measures))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_fusion_per_column_priority_and_flags(spark):
    from wxlake.plans.hourly import export_hourly_all

    t = ts("2024-01-10 10:00:00")
    root = write_tables(
        spark, stations=[station("00001")],
        hourly_national=[hourly("hourly_national", "00001", t, pres=Decimal("1000.0"))],
        hourly_isd=[hourly("hourly_isd", "00001", t, temp=Decimal("3.0"), pres=Decimal("1001.0"))],
        hourly_model=[hourly("hourly_model", "00001", t, temp=Decimal("4.0"))],
        hourly_metar=[hourly("hourly_metar", "00002", ts("2024-01-10 10:50:00"), temp=Decimal("8.0")),
                      hourly("hourly_metar", "00002", ts("2024-01-10 10:20:00"), temp=Decimal("7.0"))])
    rows = {r.station: r for r in export_hourly_all(spark, root).collect()}
    a = rows["00001"]
    assert (a.temp, a.temp_flag, a.pres, a.pres_flag) == (Decimal("3.0"), "B", Decimal("1000.0"), "A")
    assert a.rhum is None and a.rhum_flag is None
    assert rows["00002"].temp == Decimal("7.0") and rows["00002"].temp_flag == "D"


def _hours(day, n, tz_station="00001"):
    start = dt.datetime.combine(day, dt.time())
    return [hourly("hourly_national", tz_station, start + dt.timedelta(hours=h), temp=Decimal("1.0")) for h in range(n)]


def test_daily_gate_23_and_monthly_gate_24(spark):
    from wxlake.plans.daily import daily_masks

    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    rows = _hours(days[0], 22) + _hours(days[1], 23) + _hours(days[2], 24)
    root = write_tables(spark, stations=[station("00001")], hourly_national=rows)
    d23 = {r.date: r.tavg for r in daily_masks(spark, root, min_count=23).collect()}
    d24 = {r.date: r.tavg for r in daily_masks(spark, root, min_count=24).collect()}
    assert days[0] not in d23 and d23[days[1]] == Decimal("1.0") and d23[days[2]] == Decimal("1.0")
    assert days[1] not in d24 and d24[days[2]] == Decimal("1.0")


def test_daylight_saving_days_have_23_and_25_hours(spark):
    from wxlake.plans.analysis import hourly_completeness

    rows = []
    for day in (dt.date(2023, 3, 26), dt.date(2023, 10, 29)):
        start = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=3)
        rows += [hourly("hourly_national", "00001", start + dt.timedelta(hours=h), temp=Decimal("1.0")) for h in range(30)]
    root = write_tables(spark, stations=[station("00001", tz="Europe/Berlin")], hourly_national=rows)
    got = {r.date: r.hours for r in hourly_completeness(spark, root).collect()}
    assert got[dt.date(2023, 3, 26)] == 23
    assert got[dt.date(2023, 10, 29)] == 25


def test_daily_flag_lists_all_sources(spark):
    from wxlake.plans.daily import export_daily

    day = dt.datetime(2024, 1, 5)
    rows_n = [hourly("hourly_national", "00001", day + dt.timedelta(hours=h), temp=Decimal("2.0")) for h in range(20)]
    rows_m = [hourly("hourly_model", "00001", day + dt.timedelta(hours=h), temp=Decimal("2.0")) for h in range(20, 24)]
    root = write_tables(spark, stations=[station("00001")], hourly_national=rows_n, hourly_model=rows_m)
    r = export_daily(spark, root).collect()[0]
    assert r.tavg_flag == "CG" and r.tavg == Decimal("2.0")


def test_core_measure_needed_before_fusion(spark):
    from wxlake.plans.daily import export_daily

    d = dt.date(2024, 1, 5)
    root = write_tables(spark, stations=[station("00001")],
                        daily_national=[daily("daily_national", "00001", d, wspd=Decimal("10.0"))],
                        daily_ghcn=[daily("daily_ghcn", "00001", d, tavg=Decimal("5.0"), wspd=Decimal("20.0"))])
    r = export_daily(spark, root).collect()[0]
    assert r.wspd == Decimal("20.0") and r.wspd_flag == "B"


def test_month_needs_every_day(spark):
    from wxlake.plans.monthly import export_monthly

    def feb(year, n):
        return [daily("daily_national", "00001", dt.date(year, 2, k + 1), tavg=Decimal("1.0"), tmin=Decimal("0.0"),
                      tmax=Decimal("2.0"), prcp=Decimal("1.0")) for k in range(n)]

    root = write_tables(spark, stations=[station("00001")], daily_national=feb(2023, 28) + feb(2024, 28))
    got = {(r.year, r.month): r for r in export_monthly(spark, root).collect()}
    assert got[(2023, 2)].prcp == Decimal("28.0") and got[(2023, 2)].prcp_flag == "C"
    assert (2024, 2) not in got


def test_normals_gate_and_official_overlay(spark):
    from wxlake.plans.monthly import export_normals

    rows = []
    for year in range(1961, 1991):
        for month in range(1, 13):
            n = (year - 1961) * 12 + month
            if n <= 120:
                rows.append(("00001", year, month, None, Decimal("1.0"), None, None, None, None))
            if n <= 119:
                rows.append(("00002", year, month, None, Decimal("1.0"), None, None, None, None))
    official = [("00001", 1961, 1990, 1, None, Decimal("2.0"), None, None, None, None)]
    root = write_tables(spark, stations=[station("00001"), station("00002")], monthly_global=rows,
                        normals_global=official)
    got = {(r.station, r.month): r for r in export_normals(spark, root, as_of=dt.datetime(1995, 1, 1)).collect()}
    assert got[("00001", 1)].tmin == Decimal("2.0")
    assert got[("00001", 2)].tmin == Decimal("1.0")
    assert not any(k[0] == "00002" for k in got)


def test_period_ends(spark):
    def ends(year, as_of_year):
        return spark.range(1).select(normal_period_ends(F.lit(year), 1990, as_of_year).alias("e")).first()["e"]

    assert ends(1985, 2020) == [1990, 2000, 2010]
    assert ends(1985, 2021) == [1990, 2000, 2010]
    assert ends(1995, 2021) == [2000, 2010, 2020]
    assert ends(2015, 2020) == []


def test_rows_are_dealt_out_by_key_before_they_are_grouped(spark):
    from wxlake.operators.fusion import fuse
    from wxlake.plans.daily import fuse_ranked

    rows = spark.createDataFrame([("a", 1, 0, 7, 1), ("a", 1, 1, 8, 2)], "k string, v int, rank int, v__mask int, src int")
    for grouped in (fuse(rows, ["k"], ["v"], order="rank"), upsert(rows, rows.limit(1), ["k"], ["v"]), fuse_ranked(rows, ["k"], ["v"])):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        # Read from the end of the work to its start: every aggregate comes after the rows of a key have met.
        assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
