"""Small hand-made table folders for tests."""

import datetime as dt
import tempfile

from wxlake.model import SCHEMAS


def write_tables(spark, **rows):
    """Write every stored table into a fresh folder: the given rows, the rest empty."""
    root = tempfile.mkdtemp(prefix="wxlake-tables-")
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def station(id_, tz="UTC", country="DE", **kw):
    base = dict(id=id_, country=country, region=None, name=f"Station {id_}", name_alt={}, national_id=None,
                wmo=None, icao=None, iata=None, ghcn=None, wban=None, usaf=None, mosmix=None, latitude=50.0,
                longitude=8.0, altitude=100, tz=tz)
    base.update(kw)
    return tuple(base[f.name] for f in SCHEMAS["stations"].fields)


def hourly(table, station_id, time, **values):
    row = {"station": station_id, "time": time}
    row.update(values)
    return tuple(row.get(f.name) for f in SCHEMAS[table].fields)


def daily(table, station_id, date, **values):
    row = {"station": station_id, "date": date}
    row.update(values)
    return tuple(row.get(f.name) for f in SCHEMAS[table].fields)


def ts(s):
    return dt.datetime.fromisoformat(s)
