"""The nightly run: take in what has landed, store it, and publish again the days whose daily product changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.plans.daily import daily_layout, daily_masks
from wxlake.plans.ingest import FEED_ROWS, backfill_rows, clean_rows, station_table
from wxlake.session import work_dir
from wxlake.sources import sinks
from wxlake.sources.feeds.common import lines_of
from wxlake.sources.store import Load, StoredTables
from wxlake.sources.tables import Tables


def take_in(store: StoredTables, feed_lines: DataFrame, archives: DataFrame) -> Load:
    """A load with the station table replaced by the landed documents and every landed feed merged into its table."""
    load = Load(store)
    load.replace("stations", station_table(lines_of(feed_lines, "station")))
    for feed, (table, rows) in FEED_ROWS.items():
        load.merge(table, clean_rows(table, rows(lines_of(feed_lines, feed), load["stations"])))
    load.merge("hourly_national", clean_rows("hourly_national", backfill_rows(archives, load["stations"])))
    return load


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two versions of a table that differ, NULL being equal to NULL: keys, ``change`` and the new values.

    change is ``added``, ``changed`` or ``removed``; a removed row has no values.  Both versions hold a key at most once.
    """
    values = F.struct(*[c for c in after.columns if c not in keys])
    both = before.select(*keys, values.alias("was")).join(after.select(*keys, values.alias("now")), keys, "full")
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select(*keys, change.alias("change"), "now.*")


def republish_changed_days(spark: SparkSession, root: str, store: str | None = None, as_of=None) -> DataFrame:
    """The station-days whose daily product changed by taking in all feeds landed under ``root``.

    ``store`` holds the tables and products between runs; tables it does not hold yet are taken over from
    ``root``.  Nothing in it changes before all tables, the product and its changes have been computed.  Then
    the tables are published and the files of every station with a change are written anew.  A second
    run over the same feeds finds no changes.  A station that has lost all its days keeps its last files.
    """
    tables = StoredTables(spark, store or work_dir(spark, "station-store"), root)
    landed = Tables(spark, root)
    load = take_in(tables, landed["feed_lines"], landed["feed_archives"])

    def staged(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    after = staged(daily_layout(daily_masks(spark, root, as_of, tables=load)), "daily-product")
    before = daily_layout(daily_masks(spark, root, as_of, tables=tables))
    changes = staged(changed_rows(before, after, ["station", "date"]), "changed-days")
    load.publish()

    rewritten = after.join(changes.select("station").distinct(), "station", "left_semi")
    sinks.write_station_csv(sinks.values_only(rewritten), f"{tables.path}/products/daily", ["date"], replace_all=False)
    sinks.write_station_csv(sinks.source_map(rewritten, ["station", "date"]), f"{tables.path}/products/daily_map", ["date"], replace_all=False)
    return changes
