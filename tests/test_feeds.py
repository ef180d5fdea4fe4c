"""Feed decoders on literal payload lines (all values made up for the tests)."""

import datetime as dt
from decimal import Decimal

from helpers import station
from wxlake.model import FEED_LINES_SCHEMA, STATIONS_SCHEMA

LANDED = dt.datetime(2024, 1, 25)


def lines(spark, feed, path, texts, landed=LANDED):
    return spark.createDataFrame([(feed, path, i + 1, landed, t) for i, t in enumerate(texts)], FEED_LINES_SCHEMA)


def test_isd_line(spark):
    from wxlake.plans.ingest import isd_rows

    st = spark.createDataFrame([station("10001", usaf="010010", wban="99999")], STATIONS_SCHEMA)
    df = lines(spark, "isd", "isd-lite/010010-99999-2024.gz",
               ["2024 01 15 12    50   -20 10132   270    50     4 -9999", "2024 13 15 12    50   -20 10132   270    50     4 -9999"])
    rows = isd_rows(df, st).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.time == dt.datetime(2024, 1, 15, 12)
    assert (r.temp, r.pres, r.wdir, r.wspd, r.cldc, r.prcp) == (5.0, 1013.2, 270.0, 18.0, 4.0, None)
    assert r.rhum == 61


def test_metar_report(spark):
    from wxlake.sources.feeds.metar import metar_reports

    df = lines(spark, "metar", "metar/cycles/12Z/20240115.TXT",
               ["2024/01/15 12:20", "EDDF 151220Z 27010KT 4000 BR 05/M02 Q1013", "EDDF 151250Z 00000KT 9999 05/M02 Q1013",
                "EDDF 1512", "SPECI EDDF 311250Z 27010KT 9999 -SN FEW010 M01/M03 A2992"])
    rows = {r.time: r for r in metar_reports(df).collect()}
    a = rows[dt.datetime(2024, 1, 15, 12, 20)]
    assert (float(a.temp), a.wdir, a.wspd, a.vsby, a.pres, a.coco) == (5.0, 270, 18.5, 4000, 1013.0, 5)
    assert a.rhum == 61
    b = rows[dt.datetime(2024, 1, 15, 12, 50)]
    assert b.wdir is None and b.wspd is None
    c = rows[dt.datetime(2023, 12, 31, 12, 50)]
    assert c.coco == 15 and c.temp == -1.0 and c.pres == 1013.2
    assert len(rows) == 3


def test_ghcn_elements_keep_flags_and_skip_missing(spark):
    from wxlake.sources.feeds.ghcn import decode_ghcn_elements

    days = ["  123ABC", "-9999   ", "   45 Q ", "  1x0   "] + ["-9999   "] * 27
    line = "XX000000001" + "2023" + "02" + "TMAX" + "".join(days)
    short = "XX000000001" + "2023" + "02" + "PRCP" + "   10 S "
    df = lines(spark, "ghcn", "ghcnd_all/XX000000001.dly", [line, line, short])
    rows = sorted((r.date.day, r.element, r.value, r.flags) for r in decode_ghcn_elements(df).collect())
    assert rows == [(1, "PRCP", 10, "_S_"), (1, "TMAX", 123, "ABC"), (3, "TMAX", 45, "_Q_")]


def test_metno_shift_to_period_end(spark):
    from wxlake.sources.feeds.metno import metno_steps

    def step(h, p):
        return ('{"time":"2024-06-14T0%d:00:00Z","data":{"instant":{"details":{"air_temperature":10.0}},'
                '"next_1_hours":{"summary":{"symbol_code":"rain"},"details":{"precipitation_amount":%s}}}}' % (h, p))

    doc = '{"properties":{"timeseries":[%s]}}' % ",".join(step(h, p) for h, p in [(1, 0.1), (2, 0.2), (3, 0.3)])
    df = lines(spark, "metno", "metno/10001/20240614T00.json", [doc, '{"properties":{"timeseries":[{"ti'])
    got = sorted((r.time.hour, r.prcp, r.coco) for r in metno_steps(df).collect())
    assert got == [(1, None, None), (2, 0.1, 8), (3, 0.2, 8)]


def test_station_documents_skip_bad_ones(spark):
    from wxlake.plans.ingest import station_table

    good = ('{"id": "01001", "country": "DE", "name": {"en": "Nordheim", "de": "Nordheim Süd"}, '
            '"identifiers": {"wmo": "01001"}, "location": {"latitude": 1.5, "longitude": 2.5, "elevation": 100}, '
            '"timezone": "Europe/Berlin"}')
    newer = good.replace("Nordheim\"", "Nordheim New\"")
    df = spark.createDataFrame([
        ("station", "stations/a.json", 1, LANDED, good),
        ("station", "stations/b.json", 1, LANDED + dt.timedelta(hours=1), newer),
        ("station", "stations/c.json", 1, LANDED, '{"id": "1001", "country": "DE"}'),
        ("station", "stations/d.json", 1, LANDED, '{"id": "01002", "country": "DEU"}'),
        ("station", "stations/e.json", 1, LANDED, '{"id": "01003", '),
    ], FEED_LINES_SCHEMA)
    rows = station_table(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.name, r.name_alt, r.wmo, r.altitude, r.tz) == ("01001", "Nordheim New", {"de": "Nordheim Süd"},
                                                                   "01001", 100, "Europe/Berlin")


def test_zamg_local_time_and_sunshine(spark):
    from wxlake.sources.feeds.zamg import zamg_rows

    df = lines(spark, "zamg", "zamg/all.csv", ["Station;Name;Hoehe;Datum;Zeit;T °C;SO %",
                                                "11035;X;0;15-01-2024;13:00;1,5;50"])
    r = zamg_rows(df).collect()[0]
    assert r.time == dt.datetime(2024, 1, 15, 12) and r.tsun == 30 and r.temp == 1.5


def test_ghcn_ingest_latest_arrival_and_upsert(spark):
    from wxlake.plans.ingest import ghcn_daily_rows

    st = spark.createDataFrame([station("10001", ghcn="XX000000001")], STATIONS_SCHEMA)
    old = "XX000000001" + "2023" + "02" + "TMAX" + "  100   " + "-9999   " * 30
    new = "XX000000001" + "2023" + "02" + "TMAX" + "  120   " + "-9999   " * 30
    df = spark.createDataFrame([("ghcn", "a.dly", 1, LANDED, old), ("ghcn", "b.dly", 1, LANDED + dt.timedelta(days=1), new)],
                               FEED_LINES_SCHEMA)
    r = ghcn_daily_rows(df, st).collect()
    assert len(r) == 1 and r[0].tmax == 12.0 and r[0].station == "10001"


def test_decimal_results_have_storage_types(spark):
    from wxlake.model import TABLES
    from wxlake.operators.quality import conform

    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.25, 10.6)], "station string, date date, tavg double, rhum double")
    r = conform(df, TABLES["daily_national"]).collect()[0]
    assert r.tavg == Decimal("1.3") and r.rhum == 11
    assert dict(conform(df, TABLES["daily_national"]).dtypes)["tavg"] == "decimal(4,1)"



def test_corrected_file_wins_even_with_lower_values(spark):
    """A Canadian daily file lands again with a lower maximum; the correction is kept, gaps in it are not."""
    import datetime as dt

    from wxlake.plans.ingest_files import ingest_eccc_daily

    header = ",".join(["x", "x", "x", "x", "Date", "Max Temp (°C)", "Min Temp (°C)"])
    rows = []
    for path, day, tmax, tmin in (("d/71508/a.csv", 1, "30.0", "5.0"), ("d/71508/b.csv", 2, "10.0", "")):
        rows += [(path, 1, dt.datetime(2024, 1, day), header),
                 (path, 2, dt.datetime(2024, 1, day), f",,,,2023-07-01,{tmax},{tmin}")]
    lines = spark.createDataFrame(rows, "path string, line_no int, landed_at timestamp_ntz, line string")
    (row,) = ingest_eccc_daily(spark, lines).collect()
    assert float(row.tmax) == 10.0 and float(row.tmin) == 5.0


def test_humidity_at_saturation_is_100(spark):
    from pyspark.sql import functions as F

    from wxlake.functions.convert import relative_humidity

    t = spark.range(1001).select((F.col("id") / 10 - 50).alias("t"))
    assert t.where(relative_humidity("t", "t") != 100.0).count() == 0
