"""Stored upserts, loads of several tables and the nightly run, on small tables with invented stations."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import daily, hourly, station, ts, write_tables
from wxlake.model import SCHEMAS
from wxlake.plans import ingest
from wxlake.plans.republish import republish_changed_days


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def rows(spark, *data):
    return spark.createDataFrame([daily("daily_ghcn", s, dt.date.fromisoformat(d), tmax=v) for s, d, v in data], SCHEMAS["daily_ghcn"])


def held(tables):
    return {(r.station, str(r.date)): None if r.tmax is None else float(r.tmax) for r in tables["daily_ghcn"].collect()}


def dec(x):
    from decimal import Decimal
    return Decimal(x)


def archive(text, *more, name="produkt_n_stunde.txt"):
    """A made-up archive of national hourly history."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("Metadaten_x.txt", "a;b\n")
        for old in more:
            z.writestr("produkt_alt.txt", old.encode("latin-1"))
        if text is not None:
            z.writestr(name, text.encode("latin-1"))
    return data.getvalue()


def test_archives_of_national_hours(spark):
    wind = "STATIONS_ID;MESS_DATUM;QN_3;   F;   D;eor\r\n 317;2023060220;3; 2.5; 990;eor\r\n 317;2023060221;3;-999; 40;eor\r\n"
    sun = "STATIONS_ID;MESS_DATUM;FG_LBERG;eor\r\n317;2023060220:07; 10.0;eor\r\n317;xx;5;eor\r\n"
    cloud = "STATIONS_ID;MESS_DATUM; V_N;eor\r\n317;2023060220;{};eor\r\n317;2023060222;{};eor\r\n317;2023060222;{};eor\r\n"
    folder = "hourly/x/historical/stundenwerte_"
    landed = [(f"{folder}FF_00317_1_2_hist.zip", ts("2024-01-01"), archive(wind)), (f"{folder}ST_00317_row.zip", ts("2024-01-02"), archive(sun)),
              (f"{folder}N_00317_1_2_hist.zip", ts("2024-01-03"), archive(cloud.format(5, 1, 2), cloud.format(8, 8, 8))),
              (f"{folder}N_00317_1_2_hist.zip", ts("2024-01-05"), archive(cloud.format(-1, -999, -1))),
              (f"{folder}N_00317_1_2_hist.zip", ts("2024-01-06"), archive(cloud.format(7, 7, 7))[:90]),
              (f"{folder}N_00317_1_2_hist.zip", ts("2024-01-07"), archive(None)), (f"{folder}N_00999_1_2_hist.zip", ts("2024-01-07"), archive(cloud))]
    root = write_tables(spark, feed_archives=landed, hourly_national=[hourly("hourly_national", "00009", ts("2023-06-02 20:00"), temp=dec("3.0"), wdir=10)],
                        stations=[station("00009", national_id="00317"), station("00010", national_id="00317"), station("00001", country="AT", national_id="00317")])
    got = {r.time.hour: (r.station, r.temp, r.wspd, r.wdir, r.srad, r.cldc) for r in ingest.backfill_national_archives(spark, root).collect()}
    assert got == {20: ("00009", dec("3.0"), dec("9.0"), 10, 28, 5), 21: ("00009", None, None, 40, None, None), 22: ("00009", None, None, None, None, 2)}


def test_archives_are_unpacked_in_several_tasks(spark):
    from wxlake.sources.archives import ARCHIVES_PER_TASK, archive_members

    packed = [(f"{n}.zip", ts("2024-01-01"), archive("a;b\n")) for n in range(4 * ARCHIVES_PER_TASK)]
    members = archive_members(spark.createDataFrame(packed, "path string, landed_at timestamp_ntz, content binary").coalesce(1))
    assert members.count() == 2 * len(packed) and members.select(F.spark_partition_id()).distinct().count() > 1
