"""Table contracts: schemas, measure types, validator bounds and source order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC41 = T.DecimalType(4, 1)
DEC51 = T.DecimalType(5, 1)
DEC61 = T.DecimalType(6, 1)
INT = T.IntegerType()

# Storage type of every measure column.
MEASURE_TYPES: dict[str, T.DataType] = {
    "temp": DEC41, "dwpt": DEC41, "tavg": DEC41, "tmin": DEC41, "tmax": DEC41,
    "wspd": DEC41, "wpgt": DEC41,
    "pres": DEC51,
    "prcp": DEC61,
    "rhum": INT, "wdir": INT, "snow": INT, "tsun": INT, "srad": INT,
    "cldc": INT, "vsby": INT, "coco": INT,
}

# Inclusive plausibility bounds per measure; prcp and tsun depend on the grain.
BOUNDS: dict[str, tuple[float, float]] = {
    "temp": (-100, 65), "tavg": (-100, 65), "tmin": (-100, 65), "tmax": (-100, 65),
    "rhum": (0, 100),
    "wspd": (0, 250),
    "wpgt": (0, 500),
    "wdir": (0, 360),
    "pres": (850, 1090),
    "snow": (0, 11000),
    "srad": (0, 1368),
    "cldc": (0, 8),
    "coco": (0, 27),
}
GRAIN_BOUNDS: dict[str, dict[str, tuple[float, float]]] = {
    "hourly": {"prcp": (0, 350), "tsun": (0, 60)},
    "daily": {"prcp": (0, 2000), "tsun": (0, 1440)},
    "monthly": {"prcp": (0, 10000), "tsun": (0, 44640)},
}
# Visibility has no upper bound: larger values are clamped to this.
VSBY_MAX = 9999


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    grain: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(k, KEY_TYPES[k], True) for k in self.keys]
            + [T.StructField(m, MEASURE_TYPES[m], True) for m in self.measures]
        )

    @property
    def columns(self) -> list[str]:
        return list(self.keys) + list(self.measures)


KEY_TYPES: dict[str, T.DataType] = {
    "station": T.StringType(), "time": T.TimestampNTZType(), "date": T.DateType(),
    "year": INT, "month": INT, "start": INT, "end": INT,
}

HOURLY_KEYS = ("station", "time")
DAILY_KEYS = ("station", "date")

TABLES: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("hourly_national", HOURLY_KEYS,
              ("temp", "prcp", "wspd", "wdir", "tsun", "srad", "pres", "rhum", "cldc", "vsby", "coco"), "hourly"),
    TableSpec("hourly_isd", HOURLY_KEYS,
              ("temp", "prcp", "wspd", "wdir", "pres", "rhum", "cldc"), "hourly"),
    TableSpec("hourly_synop", HOURLY_KEYS,
              ("temp", "prcp", "snow", "wspd", "wpgt", "wdir", "tsun", "srad", "pres", "rhum", "cldc", "vsby", "coco"),
              "hourly"),
    TableSpec("hourly_metar", HOURLY_KEYS,
              ("temp", "wspd", "wdir", "pres", "rhum", "cldc", "vsby", "coco"), "hourly"),
    TableSpec("hourly_model", HOURLY_KEYS,
              ("temp", "prcp", "wspd", "wpgt", "wdir", "tsun", "srad", "pres", "rhum", "cldc", "vsby", "coco"),
              "hourly"),
    TableSpec("daily_national", DAILY_KEYS,
              ("tavg", "tmin", "tmax", "prcp", "snow", "wspd", "wpgt", "tsun", "srad", "pres", "rhum", "cldc"),
              "daily"),
    TableSpec("daily_ghcn", DAILY_KEYS,
              ("tavg", "tmin", "tmax", "prcp", "snow", "wspd", "wpgt", "wdir", "tsun", "cldc"), "daily"),
    TableSpec("monthly_global", ("station", "year", "month"),
              ("tavg", "tmin", "tmax", "prcp", "pres", "tsun"), "monthly"),
    TableSpec("normals_global", ("station", "start", "end", "month"),
              ("tavg", "tmin", "tmax", "prcp", "tsun", "pres"), "monthly"),
]}

HOURLY_TABLES = ("hourly_national", "hourly_isd", "hourly_synop", "hourly_metar", "hourly_model")
OBSERVATION_TABLES = HOURLY_TABLES[:4]
DAILY_TABLES = ("daily_national", "daily_ghcn")
FACT_TABLES = HOURLY_TABLES + DAILY_TABLES + ("monthly_global", "normals_global")

STATIONS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("name_alt", T.MapType(T.StringType(), T.StringType())),
    T.StructField("national_id", T.StringType()),
    T.StructField("wmo", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("ghcn", T.StringType()),
    T.StructField("wban", T.StringType()),
    T.StructField("usaf", T.StringType()),
    T.StructField("mosmix", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("tz", T.StringType()),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# ZIP or KMZ archives as landed, one row per arrival.
PLACES_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()), T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()), T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType())])

FEED_ARCHIVES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {name: spec.schema for name, spec in TABLES.items()}
SCHEMAS["stations"] = STATIONS_SCHEMA
SCHEMAS["inventory"] = INVENTORY_SCHEMA
SCHEMAS["feed_lines"] = FEED_LINES_SCHEMA
SCHEMAS["feed_archives"] = FEED_ARCHIVES_SCHEMA
SCHEMAS["feed_forecasts"] = FEED_ARCHIVES_SCHEMA
SCHEMAS["places"] = PLACES_SCHEMA

# Provenance: every source has one bit.  Products print the bit as a letter;
# letters ascend with the bit, so sorting letters equals sorting bits.
SOURCE_BITS: dict[str, int] = {
    "monthly_global": 0,
    "daily_national": 1,
    "daily_ghcn": 2,
    "hourly_national": 3,
    "hourly_isd": 4,
    "hourly_synop": 5,
    "hourly_metar": 6,
    "hourly_model": 7,
}

# First letter of each product's alphabet and the bit that receives it.
HOURLY_LETTERS = ("A", SOURCE_BITS["hourly_national"])   # A national .. E model
DAILY_LETTERS = ("A", SOURCE_BITS["daily_national"])     # A national daily .. G model
MONTHLY_LETTERS = ("B", SOURCE_BITS["monthly_global"])   # B monthly_global .. I model

# Columns each hourly source contributes to the fused hourly product;
# other stored columns of that source are ignored.
HOURLY_FUSED_MEASURES = ("temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco")
HOURLY_CONTRIBUTES: dict[str, tuple[str, ...]] = {
    "hourly_national": ("temp", "dwpt", "rhum", "wdir", "wspd", "pres", "prcp", "tsun"),
    "hourly_isd": ("temp", "dwpt", "rhum", "wdir", "wspd", "pres", "prcp"),
    "hourly_synop": ("temp", "dwpt", "rhum", "wdir", "wspd", "pres", "prcp", "snow", "wpgt", "tsun", "coco"),
    "hourly_metar": ("temp", "dwpt", "rhum", "wdir", "wspd", "pres", "coco"),
    "hourly_model": ("temp", "dwpt", "rhum", "wdir", "wspd", "pres", "prcp", "wpgt", "coco"),
}

DAILY_MEASURES = ("tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun")
MONTHLY_MEASURES = ("tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun")
CORE_MEASURES = ("tavg", "tmin", "tmax", "prcp")
NORMALS_MEASURES = ("tmin", "tmax", "prcp", "wspd", "pres", "tsun")

INVENTORY_MODES = ("P", "H", "D", "M", "N")
