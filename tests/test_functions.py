"""Column functions: conversions, dew point, codes, zones, provenance letters."""

import datetime as dt
import math

from pyspark.sql import functions as F

from wxlake.functions import codes, convert, flags, timefn
from wxlake.operators.rollup import circular_mean


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_relative_humidity_and_dew_point(spark):
    rh = one(spark, F.round(convert.relative_humidity(F.lit(20.0), F.lit(10.0)), 1))
    assert rh == 52.5
    assert float(one(spark, convert.dew_point(F.lit(20.0), F.lit(50)))) == 9.3
    assert one(spark, convert.dew_point(F.lit(20.0), F.lit(0))) is None
    assert one(spark, convert.dew_point(F.lit(None).cast("double"), F.lit(50))) is None


def test_sea_level_pressure(spark):
    p = one(spark, F.round(convert.sea_level_pressure(F.lit(950.0), F.lit(15.0), F.lit(500)), 1))
    assert p == 1007.7
    assert one(spark, convert.sea_level_pressure(F.lit(-999.0), F.lit(15.0), F.lit(500))) is None
    assert one(spark, convert.sea_level_pressure(F.lit(950.0), F.lit(None).cast("double"), F.lit(500))) is None


def test_oktas_round_half_to_even(spark):
    vals = [one(spark, convert.oktas(F.lit(x))) for x in (6.25, 18.75, 100.0)]
    assert vals == [0.0, 2.0, 8.0]


def test_condition_tables(spark):
    assert one(spark, codes.condition_metno(F.lit("lightrainshowers_day"))) == 17
    assert one(spark, codes.condition_metno(F.lit("unknown"))) is None
    assert one(spark, codes.condition_metar(F.lit("-SN"))) == 15
    assert one(spark, codes.condition_metar(F.lit("TSRA"))) == 25
    assert one(spark, codes.condition_dwd(F.lit(95))) == 25
    assert one(spark, codes.condition_mosmix(F.lit(61))) == 7
    assert one(spark, codes.condition_poi(F.lit(18))) == 17
    assert one(spark, codes.sky_cover(F.lit(9))) is None


def test_local_time_half_hour_zone(spark):
    t = F.lit("2024-01-01 18:45:00").cast("timestamp_ntz")
    assert one(spark, timefn.to_local(t, F.lit("Asia/Kolkata"))) == dt.datetime(2024, 1, 2, 0, 15)
    assert one(spark, timefn.to_local(t, F.lit("Pacific/Kiritimati"))) == dt.datetime(2024, 1, 2, 8, 45)


def test_micros_into_hour(spark):
    t = F.lit("2024-01-01 10:20:30.000005").cast("timestamp_ntz")
    assert one(spark, timefn.micros_into_hour(t)) == (20 * 60 + 30) * 1_000_000 + 5


def test_letters_sorted_and_null(spark):
    m = flags.bit(3).bitwiseOR(flags.bit(7))
    assert one(spark, flags.letters(m, ("A", 1))) == "CG"
    assert one(spark, flags.letters(F.lit(None).cast("int"), ("A", 1))) is None


def test_circular_mean_cases(spark):
    def mean(*degs):
        s = sum(math.sin(math.radians(d)) for d in degs)
        c = sum(math.cos(math.radians(d)) for d in degs)
        return one(spark, circular_mean(F.lit(s), F.lit(c), as_integer=True))

    assert mean(350, 10) == 0
    assert mean(350, 30) == 10
    assert mean(180, 270) == 225
    assert mean(90, 270) is None
