"""Studies of stations, places and forecasts against plain loops, on invented stations."""

import datetime as dt
import io
import math
import random
import zipfile
from decimal import Decimal
from statistics import mean, median, stdev

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import daily, hourly, station, ts, write_tables
from wxlake.operators.neighbours import neighbour_pairs
from wxlake.plans import analysis, climate, forecasts
from wxlake.plans.places import estimate_place_weather
from wxlake.sources.tables import read_table

TENTH = Decimal("0.1")


def tenths(x):
    return Decimal(str(x)).quantize(TENTH)


def distance(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


PLACES = {"pole1": (89.9, 10.0), "pole2": (89.5, -170.0), "south": (-90.0, 0.0), "date1": (0.0, 179.9), "date2": (0.3, -179.9),
          "same1": (50.0, 8.0), "same2": (50.0, 8.0), "near": (51.5, 9.0), "far": (60.0, 8.0), "edge": (50.0, 12.19)}


def test_neighbours_over_poles_and_the_date_line(spark):
    rnd = random.Random(1)
    places = PLACES | {f"r{i}": (math.degrees(math.asin(rnd.uniform(-1, 1))), rnd.uniform(-180, 180)) for i in range(150)}
    rows = [station(k, latitude=a, longitude=b) for k, (a, b) in places.items()] + [station("none", latitude=None), station("half", longitude=None)]
    table = spark.createDataFrame(rows, "id string, country string, region string, name string, name_alt map<string,string>, national_id string, wmo string,"
                                  " icao string, iata string, ghcn string, wban string, usaf string, mosmix string, latitude double, longitude double, altitude int, tz string")
    for radius in (0.0, 300.0, 2500.0, 21000.0):
        got = sorted((r.station, r.neighbour) for r in neighbour_pairs(table, radius).collect())
        assert got == sorted((a, b) for a in places for b in places if a != b and distance(places[a], places[b]) <= radius)


def test_days_beside_the_median_of_neighbours(spark):
    rnd = random.Random(2)
    days = [daily("daily_ghcn", s, dt.date(2020, 1, 1) + dt.timedelta(d), tmin=None if rnd.random() < 0.3 else tenths(rnd.uniform(-9, 9)),
                  tmax=None if rnd.random() < 0.2 else tenths(rnd.uniform(9, 20)), prcp=Decimal(1))
            for s in [*PLACES, "unknown"] for d in range(12) if rnd.random() < 0.8]
    root = write_tables(spark, stations=[station(k, latitude=a, longitude=b) for k, (a, b) in PLACES.items()], daily_ghcn=days)
    want = []
    for s, date, _, tmin, tmax, *_ in days:
        for measure, value, at in (("tmin", tmin, 3), ("tmax", tmax, 4)):
            others = [r[at] for r in days if r[1] == date and r[at] is not None and r[0] != s and s in PLACES and r[0] in PLACES
                      and distance(PLACES[s], PLACES[r[0]]) <= 300]
            if value is not None and others:
                want.append((s, date, measure, value, len(others), round(float(median(others)), 6), round(float(value - median(others)), 6)))
    got = [(*r[:5], round(r.expected, 6), round(r.difference, 6)) for r in climate.check_against_neighbours(spark, root).collect()]
    assert sorted(got) == sorted(want) and want


def shuffled_rows(plan):
    """Rows written to the exchanges of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_days_are_not_sent_to_every_neighbour(spark):
    places = [f"s{i}" for i in range(40)]
    days = [daily("daily_ghcn", s, dt.date(2020, 1, 1) + dt.timedelta(d), tmin=Decimal(k), tmax=Decimal(k + 1), prcp=Decimal(1))
            for k, s in enumerate(places) for d in range(50)]
    checked = climate.check_against_neighbours(spark, write_tables(spark, stations=[station(s) for s in places], daily_ghcn=days))
    assert {r.neighbours for r in checked.collect()} == {39}
    assert shuffled_rows(checked._jdf.queryExecution().executedPlan()) < 2 * len(days)


def snht(months):
    by = {}
    for _, m, t in months:
        by.setdefault(m, []).append(t)
    a = [t - mean(by[m]) for _, m, t in months]
    z = [(x - mean(a)) / stdev(a) for x in a]
    scores = [(round(k * mean(z[:k]) ** 2 + (len(z) - k) * mean(z[k:]) ** 2, 9), -k) for k in range(1, len(z))]
    best, k = max(scores)
    return best, *months[-k][:2], mean(a[-k:]) - mean(a[:-k])


def test_breaks_of_a_record(spark):
    rnd = random.Random(3)
    spans = {"jump": [(y, m) for y in range(1990, 2004) for m in range(1, 13) if (y, m) != (1995, 5)], "calm": [(y, m) for y in range(2000, 2012) for m in range(1, 13)],
             "short": [(2000, m) for m in range(1, 13)], "flat": [(y, m) for y in range(2000, 2012) for m in range(1, 13)]}
    values = {s: [(y, m, float(tenths(10 * math.sin(m) + (0 if s == "flat" else rnd.gauss(0, 1)) + (3 if s == "jump" and (y, m) >= (1998, 7) else 0))))
                  for y, m in span] for s, span in spans.items()}
    for shift in (0, 7):
        rows = [(s, y, m, tenths(t + shift)) for s, months in values.items() for y, m, t in months] + [("jump", 2005, 1, None)]
        got = {r.station: r for r in climate.station_breaks(spark.createDataFrame(rows, "station string, year int, month int, tavg decimal(4,1)"), 120).collect()}
        assert set(got) == {"jump", "calm"} and (got["jump"].break_year, got["jump"].break_month) == (1998, 7)
        for s, r in got.items():
            statistic, year, month, jump = snht(values[s])
            assert (r.months, r.break_year, r.break_month) == (len(values[s]), year, month)
            assert np.allclose((r.statistic, r.shift), (statistic, jump))


def test_heat_waves_equal_a_day_by_day_loop(spark):
    rnd = random.Random(4)
    normal = {m: tenths(10 + m) for m in range(1, 12)}
    days, want = [], []
    for s in ("A", "B"):
        run, warm, date = [], False, dt.date(2019, 1, 1)
        while date < dt.date(2022, 1, 1):
            warm = warm if rnd.random() < 0.9 else not warm
            base = normal.get(date.month, Decimal(20))
            tmax = None if rnd.random() < 0.02 else base + (5 + rnd.choice([TENTH, Decimal(1), Decimal(2)]) if warm else Decimal(5))
            if rnd.random() > 0.01:
                days.append((s, date, tmax))
            else:
                tmax = None
            if tmax is not None and date.month in normal and tmax - base > 5:
                run.append((date, tmax, tmax - base))
            else:
                if len(run) >= 6:
                    peak = max(t for _, t, _ in run)
                    want.append((s, run[0][0], run[-1][0], len(run), peak, next(d for d, t, _ in run if t == peak), round(float(sum(e for *_, e in run) / len(run)), 9)))
                run = []
            date += dt.timedelta(1)
    normals = spark.createDataFrame([(s, m, t) for s in ("A", "B") for m, t in normal.items()], "station string, month int, tmax decimal(4,1)")
    table = spark.createDataFrame(days, "station string, date date, tmax decimal(4,1)").repartition(3)
    got = [(*r[:6], round(r.mean_excess, 9)) for r in climate.hot_runs(table, normals, 5.0, 6).collect()]
    assert sorted(got) == sorted(want) and any(r[1].month != r[2].month for r in want)


def test_forecasts_follow_a_line_through_past_hours(spark):
    rnd = random.Random(5)
    now = ts("2024-06-20")
    model, national, want = [], [], {}
    for s, slope, spread in (("A", 0.8, 9), ("B", 1.3, 9), ("one", 1.0, 0), ("new", 1.0, 9)):
        xs, ys = [], []
        for h in range(-60, 300):
            time, x = now + dt.timedelta(hours=h), tenths(10 + spread * rnd.random())
            y = tenths(float(x) * slope + 2 + rnd.random()) if h < 0 else Decimal(-50)
            model.append(hourly("hourly_model", s, time, temp=x))
            if rnd.random() < 0.7 and s != "new":
                national.append(hourly("hourly_national", s, time, temp=y))
                if h < 0:
                    xs.append(float(x))
                    ys.append(float(y))
            if 0 <= h <= 240:
                want[s, time] = x
        b, a = np.polyfit(xs, ys, 1) if spread and xs else (1.0, mean(ys) - mean(xs) if xs else 0.0)
        want |= {k: (x, round(a + b * float(x), 6), len(xs)) for k, x in want.items() if k[0] == s}
    got = forecasts.calibrate_forecasts(spark, write_tables(spark, hourly_model=model, hourly_national=national)).collect()
    assert {(r.station, r.time): (r.temp, round(r.temp_calibrated, 6), r.pairs) for r in got} == want


def test_hours_a_source_gives_to_a_day(spark):
    tables = {"hourly_national": [hourly("hourly_national", "A", ts("2024-03-30 22:00") + dt.timedelta(hours=h), temp=Decimal(1), prcp=Decimal(0) if h % 2 else None)
                                  for h in range(60)],
              "hourly_metar": [hourly("hourly_metar", "A", ts("2024-03-31 05:20") + dt.timedelta(minutes=30 * h), wspd=Decimal(3)) for h in range(48)]
              + [hourly("hourly_metar", "lost", ts("2024-03-31 05:20"), wspd=Decimal(3))]}
    root = write_tables(spark, stations=[station("A", tz="Europe/Berlin")], **tables)
    got = {(str(r.date)[5:], r.source, r.measure): (r.hours, r.pass_daily, r.pass_monthly) for r in analysis.daily_gate_report(spark, root).collect()}
    assert got[("03-31", "national", "temp")] == (23, True, False) and got[("04-01", "national", "temp")] == (24, True, True)
    assert got[("03-31", "metar", "wspd")] == (17, False, False) and got[("04-01", "metar", "wspd")] == (7, False, False)
    assert {k[1:] for k in got} == {("national", "temp"), ("national", "prcp"), ("metar", "wspd")}


def test_monthly_sources_go_with_their_values(spark, sf0001):
    from wxlake.plans.monthly import export_monthly, export_monthly_source_map

    months, flags = export_monthly(spark, sf0001), export_monthly_source_map(spark, sf0001)
    assert flags.count() == months.count() == months.join(flags, ["station", "year", "month"]).count()
    assert flags.where(F.col("tavg_flag").isNotNull()).count() == months.where("tavg is not null").count()


def test_weather_of_places_between_stations(spark):
    rnd = random.Random(6)
    spots = PLACES | {f"r{i}": (rnd.uniform(49, 51), rnd.uniform(7, 9)) for i in range(8)}
    heights = {s: rnd.choice([None, 0, 350, 1200]) for s in spots}
    start = dt.date(2020, 1, 25)
    days = [daily("daily_ghcn", s, start + dt.timedelta(d), tmin=None if rnd.random() < 0.3 else tenths(rnd.uniform(-9, 9)),
                  tmax=None if rnd.random() < 0.2 else tenths(rnd.uniform(9, 20)), prcp=None if rnd.random() < 0.3 else Decimal(d))
            for s in [*spots, "unknown", "lost"] for d in range(12) if rnd.random() < 0.8]
    places = [(i, rnd.uniform(49.5, 50.5), rnd.uniform(7, 9), rnd.choice([None, 100, 2000]), start + dt.timedelta(i), start + dt.timedelta(i + 5)) for i in range(9)]
    places += [(20, *places[0][1:]), (21, 89.95, -100.0, 5, start, dt.date(9999, 12, 31)), (22, 0.1, -179.95, None, start, start)]
    odd = [(30, None, 8.0, 1, start, start), (31, 50.0, 181.0, 1, start, start), (32, 50.0, 8.0, 1, None, start), (33, 50.0, 8.0, 1, start, start - dt.timedelta(1))]
    root = write_tables(spark, places=places + odd, daily_ghcn=days,
                        stations=[station(k, latitude=a, longitude=b, altitude=heights[k]) for k, (a, b) in spots.items()] + [station("lost", latitude=95.0)])
    want = {}
    for id_, lat, lon, height, first, last in places:
        for date in {r[1] for r in days if first <= r[1] <= last}:
            around = [(r, 1 / max(distance((lat, lon), spots[r[0]]), 1) ** 2) for r in days
                      if r[1] == date and r[0] in spots and distance((lat, lon), spots[r[0]]) <= 100 and any(v is not None for v in r[3:6])]
            means = []
            for at, lapse in ((3, 0.0065), (4, 0.0065), (5, 0)):
                known = [(float(r[at]) - (lapse * (height - heights[r[0]]) if None not in (height, heights[r[0]]) else 0), w) for r, w in around if r[at] is not None]
                means.append(round(sum(v * w for v, w in known) / sum(w for _, w in known), 6) if known else None)
            if around:
                want[id_, date] = (*means, len(around))
    got = {(r.place_id, r.date): (*[None if v is None else round(v, 6) for v in (r.tmin, r.tmax, r.prcp)], r.stations)
           for r in estimate_place_weather(spark, root).collect()}
    assert got == want and {21, 22} <= {k[0] for k in want}


def kmz(issued, values):
    """A forecast document with hourly steps, packed; made up for the test."""
    issue = ts(issued)
    steps = "".join(f"<d:TimeStep>{issue + dt.timedelta(hours=h):%Y-%m-%dT%H:%M:%S.000Z}</d:TimeStep>" for h in range(-1, len(next(iter(values.values()))) - 1))
    vectors = "".join(f"<d:Forecast d:elementName='{e}'><d:value> {'  '.join(map(str, v))} </d:value></d:Forecast>" for e, v in values.items())
    second = "<k:Placemark><k:ExtendedData><d:Forecast d:elementName='FF'><d:value>9</d:value></d:Forecast></k:ExtendedData></k:Placemark>"
    text = (f"<k:kml xmlns:k='a' xmlns:d='b'><k:Document><k:ExtendedData><d:ProductDefinition><d:IssueTime>{issue:%Y-%m-%dT%H:%M:%SZ}</d:IssueTime>"
            f"<d:ForecastTimeSteps>{steps}</d:ForecastTimeSteps></d:ProductDefinition></k:ExtendedData><k:Placemark><k:ExtendedData>{vectors}"
            f"</k:ExtendedData></k:Placemark>{second}</k:Document></k:kml>")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("doc.kml", text)
    return bytearray(packed.getvalue())


def test_errors_of_forecast_runs_by_lead_time(spark):
    rnd = random.Random(7)
    issued, n = "2024-05-01 06:00", 60
    first = [rnd.choice(["-", round(rnd.uniform(270, 290), 2)]) for _ in range(n)]
    second = [rnd.choice(["-", round(rnd.uniform(270, 290), 2)]) for _ in range(n)]
    runs = [("a/M_1_X1.kmz", ts("2024-05-01 07:00"), kmz(issued, {"TTT": first, "PPPP": [100000] * n})),
            ("a/M_2_X1.kmz", ts("2024-05-01 08:00"), kmz(issued, {"TTT": second})), ("a/M_3_X1.kmz", ts("2024-05-01 09:00"), bytearray(b"damaged")),
            ("a/M_4_none.kmz", ts("2024-05-01 09:00"), kmz(issued, {"TTT": first}))]
    seen = {h: tenths(rnd.uniform(0, 15)) for h in range(-1, n - 1) if rnd.random() < 0.8}
    hours = [hourly("hourly_national", "S1", ts(issued) + dt.timedelta(hours=h), temp=t, pres=Decimal(1001), wspd=Decimal(1)) for h, t in seen.items()]
    root = write_tables(spark, feed_forecasts=runs, hourly_national=hours, stations=[station("S1", mosmix="X1"), station("S2", mosmix="X1"), station("S3")])
    want = {}
    for h, t in seen.items():
        value = second[h + 1] if second[h + 1] != "-" else first[h + 1]
        if h >= 0:
            want.setdefault(("pres", h // 24), []).append(-1.0)
            if value != "-":
                want.setdefault(("temp", h // 24), []).append(value - 273.15 - float(t))
    got = {(r.station, r.measure, r.lead_day): (r.pairs, r.bias, r.mae, r.rmse) for r in forecasts.score_forecast_runs(spark, root).collect()}
    assert set(got) == {("S1", *k) for k in want} and {k[1] for k in want} == {0, 1, 2}
    for k, errors in want.items():
        assert np.allclose(got["S1", *k], (len(errors), mean(errors), mean(map(abs, errors)), math.sqrt(mean(e * e for e in errors))))


def test_world_index_weighs_cells_by_area(spark):
    rnd = random.Random(8)
    spots = {"a": (50.0, 8.0), "b": (54.9, 5.0), "c": (55.0, 8.0), "top": (90.0, 1.0), "dateline": (-12.0, 180.0), "west": (-12.0, -180.0),
             "bottom": (-90.0, 0.0), "young": (0.0, 0.0)}
    cells = {"a": (10, 1), "b": (10, 1), "c": (11, 1), "top": (17, 0), "dateline": (-3, -36), "west": (-3, -36), "bottom": (-18, 0), "young": (0, 0)}
    values = {(s, y, m): tenths(rnd.uniform(-20, 20)) for s in [*spots, "lost", "unknown"] for y in range(1970 if s == "young" else 1955, 1995)
              for m in (1, 7) if rnd.random() < 0.8 and not (s == "young" and y in range(1976, 1991))}
    stations = [station(s, latitude=a, longitude=b) for s, (a, b) in spots.items()] + [station("lost", longitude=None)]
    table = read_table(spark, write_tables(spark, stations=stations), "stations")
    want = {}
    for y in range(1955, 1995):
        for m in (1, 7):
            found = {}
            for s, cell in cells.items():
                normal = [float(v) for (t, u, n), v in values.items() if (t, n) == (s, m) and 1961 <= u <= 1990]
                if (s, y, m) in values and len(normal) >= 15:
                    found.setdefault(cell, []).append(float(values[s, y, m]) - mean(normal))
            area = {c: math.cos(math.radians(5 * c[0] + 2.5)) for c in found}
            if found:
                want[y, m] = (round(sum(area[c] * mean(v) for c, v in found.items()) / sum(area.values()), 9), len(found), sum(map(len, found.values())))
    for shift in (0, 30):
        rows = [(*k, v + shift) for k, v in values.items()] + [("a", 1900, 1, None)]
        months = spark.createDataFrame(rows, "station string, year int, month int, tavg decimal(4,1)")
        assert {(r.year, r.month): (round(r.anomaly, 9), r.cells, r.stations) for r in climate.temperature_index(months, table, 15).collect()} == want
