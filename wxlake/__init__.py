"""wxlake: weather-station time series on Spark.

Decodes raw observation and forecast feeds into one schema, validates and
upserts them, fuses overlapping sources by priority while recording which
source supplied each value, and rolls hours up into local days, months and
30-year climate normals.  Every job is a DataFrame plan over all stations at
once.
"""

__version__ = "0.1.0"
