"""Station catalogue documents and the approximate temperature quantiles."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import hourly, station, write_tables
from wxlake.model import SCHEMAS
from wxlake.plans import analysis, catalog
from wxlake.plans.hourly import export_hourly_all
from wxlake.plans.inventory import stored_inventory
from wxlake.sources.tables import FrameTables, Tables


def _station(sid, name, name_alt, tz="Europe/Berlin"):
    return (sid, "DE", "BE", name, name_alt, None, "10384", None, None, None, None, None, None, 52.5, 13.4, 50, tz)


def test_catalog_documents_and_subsets(spark):
    d = dt.date
    stations = spark.createDataFrame([
        _station("A0001", "Berlin", {"de": "Berlin", "en": "Old name"}),
        _station("B0002", None, {"fr": "Genève"}, tz=None),
        _station("C0003", "Plain", None),
    ], SCHEMAS["stations"])
    inventory = spark.createDataFrame([
        ("A0001", "P", d(2024, 6, 1), d(2024, 6, 30)),
        ("A0001", "H", d(2000, 1, 1), d(2020, 1, 1)),
        ("A0001", "H", d(1999, 5, 1), d(2010, 1, 1)),  # a second copy of the key: ranges merge
        ("A0001", "D", d(1990, 1, 1), d(2024, 6, 19)),
        ("A0001", "N", d(1961, 1, 1), d(1990, 12, 31)),
        ("C0003", "M", d(2000, 1, 1), d(2010, 12, 1)),
        ("Z9999", "H", d(2000, 1, 1), d(2001, 1, 1)),  # not a known station
    ], SCHEMAS["inventory"])
    full = {r.id: r for r in catalog.catalog_full(stations, stored_inventory_of(inventory)).collect()}
    assert set(full) == {"A0001", "B0002", "C0003"}
    a, b, c = full["A0001"], full["B0002"], full["C0003"]
    assert a.name == {"de": "Berlin", "en": "Berlin"}
    assert b.name == {"fr": "Genève"} and b.timezone is None
    assert c.name == {"en": "Plain"}
    assert tuple(a.inventory.hourly) == (d(1999, 5, 1), d(2020, 1, 1))
    assert tuple(a.inventory.model) == (d(2024, 6, 1), d(2024, 6, 30))
    assert tuple(a.inventory.normals) == (1961, 1990) and a.inventory.monthly.start is None
    assert tuple(c.inventory.monthly) == (2000, 2010) and c.inventory.daily.end is None
    assert all(v is None for rng in b.inventory for v in rng)
    assert tuple(a.identifiers) == (None, "10384", None) and a.location.elevation == 50

    lite = catalog.has_coverage(catalog.catalog_full(stations, stored_inventory_of(inventory)))
    assert sorted(r.id for r in lite.collect()) == ["A0001", "C0003"]


def stored_inventory_of(inventory):
    return stored_inventory(FrameTables({"inventory": inventory}))


def test_catalog_exports_agree(spark, sf001):
    full = catalog.export_catalog_full(spark, sf001).collect()
    lite = catalog.export_catalog_lite(spark, sf001).collect()
    covered = [r for r in full if any(rng.end is not None for rng in r.inventory)]
    assert sorted(lite, key=lambda r: r.id) == sorted(covered, key=lambda r: r.id)
    assert len(full) == Tables(spark, sf001)["stations"].count()
    slim = catalog.export_catalog_slim(spark, sf001)
    lib = catalog.export_catalog_lib(spark, sf001)
    assert lib.columns == slim.columns[:13]
    assert sorted(map(tuple, lib.collect())) == sorted(tuple(r)[:13] for r in slim.collect())


def test_temperature_quantiles_within_rank_bound(spark, sf001):
    got = {(r.country, r.year, r.month): r for r in analysis.approx_temperature_quantiles(spark, sf001).collect()}
    t = Tables(spark, sf001)
    hours = export_hourly_all(spark, sf001).filter(F.col("temp").isNotNull()) \
        .join(t["stations"].select(F.col("id").alias("station"), "country"), "station")
    groups = {}
    for r in hours.select("country", F.year("date").alias("y"), F.month("date").alias("m"), "temp").collect():
        groups.setdefault((r.country, r.y, r.m), []).append(r.temp)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            k = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - k) for r in ranks) <= 0.01 * n, (key, q, v)


def test_product_coverage_ignores_forecasts(spark):
    from wxlake.plans.inventory import product_coverage

    d = dt.date
    days = spark.createDataFrame([
        ("A", d(2020, 1, 1), 1.0, "G", None, None), ("A", d(2020, 1, 2), 1.0, "G", 2.0, "B"), ("A", d(2020, 1, 5), 1.0, "C", None, None),
        ("A", d(2020, 1, 9), None, None, None, None), ("A", d(2020, 1, 8), 1.0, "DG", None, None), ("model", d(2020, 1, 1), 1.0, "G", None, None),
    ], "station string, date date, tmin double, tmin_flag string, tmax double, tmax_flag string")
    months = spark.createDataFrame([("A", 2019, 12, 1.0, "A"), ("A", 2020, 2, 1.0, "B"), ("A", 2020, 3, 1.0, "DI"), ("model", 2020, 1, 1.0, "I")],
                                   "station string, year int, month int, tavg double, tavg_flag string")
    normals = spark.createDataFrame([("A", 1961, 1990, 1, 1.0), ("A", 1991, 2020, 1, 1.0)], "station string, start int, end int, month int, tmax double")
    got = {(r.station, r.mode): (r.start, r.end) for r in product_coverage(days, months, normals).collect()}
    assert got == {("A", "D"): (d(2020, 1, 2), d(2020, 1, 5)), ("A", "M"): (d(2019, 12, 1), d(2020, 2, 1)), ("A", "N"): (d(1961, 1, 1), d(2020, 12, 31))}


def test_product_coverage_fuses_the_hours_once(spark):
    from wxlake.plans.daily import export_daily
    from wxlake.plans.inventory import product_coverage, refresh_inventory_products
    from wxlake.plans.monthly import export_monthly, export_normals

    # 23 hours make a day, but not one that counts for its month; the other days are whole.
    hours = [hourly("hourly_isd", "00001", dt.datetime(2024, 2, 1) + dt.timedelta(hours=k), temp=Decimal(k % 24)) for k in range(1, 29 * 24)]
    hours += [hourly("hourly_isd", "00002", dt.datetime(2024, 2, 1) + dt.timedelta(hours=k), temp=Decimal(k % 24)) for k in range(29 * 24)]
    root = write_tables(spark, stations=[station("00001"), station("00002")], hourly_isd=hours)
    got = refresh_inventory_products(spark, root)
    assert not [f for f in got.inputFiles() if "hourly_" in f]
    want = product_coverage(export_daily(spark, root), export_monthly(spark, root), export_normals(spark, root))
    assert sorted(got.collect()) == sorted(want.collect())
    assert {(r.station, r["mode"]) for r in got.collect()} == {("00001", "D"), ("00002", "D"), ("00002", "M")}
