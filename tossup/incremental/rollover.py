"""Merge loaded downloads into the archives, with the same result regardless of load order.

A market or odds file becomes one snapshot or scrape. Other feeds are upserted: a file replaces
rows with the same key from the archive and older files. Each load recomputes the latest file for
every incoming key, and rewrites only the day partitions where rows are added or removed.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tossup.functions.names import quoted
from tossup.functions.numbers import nan_to_null
from tossup.operators.groups import latest_rows
from tossup.operators.reshape import union_by_name
from tossup.sources.csv_files import header_names
from tossup.sources.daily_archives import (
    SOURCE_FILE_COLUMN,
    Change,
    DailyArchives,
    partition_name,
    partition_date,
)
from tossup.sources.feed_store import FeedStore, Layout, feed_layouts
from tossup.sources.json_files import SnapshotLayout
from tossup.sources.schemas import ARCHIVE_OF_FEED, TABLES
from tossup.sources.scratch import materialize
from tossup.spec import ContestSpec

# Key columns on which a file's rows replace earlier rows. Null keys never match.
_UPSERT_KEYS = {
    "polls": ["question_id"],
    "poll_averages": ["state", "_date", "candidate_name"],
    "model_a_runs": ["state", "_date", "branch"],
    "model_b_runs": ["state", "_date"],
}


def get_archive_layouts(spec: ContestSpec) -> dict[str, Layout]:
    """Extend `feed_layouts` to read all archive columns while accepting the same files."""
    layouts = feed_layouts(spec)
    for feed, table in ARCHIVE_OF_FEED.items():
        if table in _UPSERT_KEYS:
            extra_cols = {
                k: v for k, v in TABLES[table].items() if k not in layouts[feed].columns
            }
            layouts[feed] = replace(layouts[feed], optional=extra_cols)
    return layouts | {
        "market": SnapshotLayout(),
        "odds": replace(layouts["odds"], all_fields=True),
    }


def initialize_archives(archives: DailyArchives, tables: dict[str, DataFrame]) -> None:
    """Write the archive tables as is, partitioned by day."""

    def build_initial_load(df: DataFrame) -> Change:
        return [], df.withColumn(SOURCE_FILE_COLUMN, F.lit(None).cast("long"))

    archives.change(
        {table: partial(build_initial_load, df) for table, df in tables.items()}
    )


def fold_in(archives: DailyArchives, store: FeedStore, arrived: DataFrame) -> None:
    """Idempotently merge loaded files whose ``file_id`` is in ``arrived`` into the archives."""
    files = store.fresh_contents(arrived)
    if feeds := [row.feed for row in files.select("feed").distinct().collect()]:
        build_change = partial(
            _build_change,
            archives,
            store,
            files,
            materialize(store.accepted_originals()),
        )
        archives.change(
            {ARCHIVE_OF_FEED[feed]: partial(build_change, feed) for feed in feeds}
        )


def day_counts(archives: DailyArchives, table: str) -> DataFrame:
    """Count an archive's total rows, downloaded rows and non-null, non-NaN values per day."""
    df = archives.read(table)
    non_null_flags = (
        F.isnotnull(
            nan_to_null(quoted(name)) if dtype == "double" else quoted(name)
        ).cast("int")
        for name, dtype in df.drop(SOURCE_FILE_COLUMN).dtypes
    )
    return df.groupBy(
        F.lit(table).alias("table_name"), partition_date(table).alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count(SOURCE_FILE_COLUMN).alias("from_files"),
        F.sum(sum(non_null_flags)).alias("filled"),
    )


def _build_change(
    archives: DailyArchives,
    store: FeedStore,
    files: DataFrame,
    originals: DataFrame,
    feed: str,
) -> Change:
    table = ARCHIVE_OF_FEED[feed]
    files = files.filter(F.col("feed") == feed)
    schema, key_cols = archives.schema(table), _UPSERT_KEYS.get(table)
    derived_cols = {SOURCE_FILE_COLUMN: F.col("file_id")}
    if feed == "market":
        derived_cols |= {
            "snapshot_id": F.col("file_id"),
            "fetched_at": F.col("landed_at"),
        }
    elif feed == "odds":
        derived_cols |= _build_odds_columns(files)
        schema = _add_venue_fields(schema, list(derived_cols))

    def read_rows(files_df: DataFrame) -> DataFrame:
        df = store.dated_table(feed, files_df)
        exprs = {
            name: F.col(name) for name in TABLES[table] if name in df.columns
        } | derived_cols
        columns = (
            exprs.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        return df.select(*columns, F.col("landed_at").alias("_landed_at"))

    def with_date(df: DataFrame) -> DataFrame:
        return df.withColumn("_date", partition_date(table))

    # Duplicate files also affect partitions, as one may have been treated as the original so far.
    incoming_df, affected_dfs = with_date(read_rows(files.filter("is_original"))), [
        read_rows(files)
    ]
    if key_cols:
        keys_df = materialize(incoming_df.select(*key_cols).dropna().distinct())
        matched_df = with_date(read_rows(originals)).join(
            keys_df, key_cols, "left_semi"
        )
        null_key_df = incoming_df.filter(
            " OR ".join(f"{name} IS NULL" for name in key_cols)
        )
        incoming_df = null_key_df.unionByName(
            latest_rows(matched_df, key_cols, ["_landed_at", SOURCE_FILE_COLUMN])
        )
        if "_date" not in key_cols:
            affected_dfs += [
                incoming_df,
                archives.read(table).join(keys_df, key_cols, "left_semi"),
            ]
    partitions_df = union_by_name(
        df.select(partition_name(table).alias("day")) for df in affected_dfs
    )
    days = {row.day for row in partitions_df.distinct().collect()}

    existing_df = with_date(archives.read(table, days, schema))
    existing_df = existing_df.join(
        files.selectExpr(f"file_id AS {SOURCE_FILE_COLUMN}"),
        SOURCE_FILE_COLUMN,
        "left_anti",
    )
    output_dfs = [
        existing_df.join(keys_df, key_cols, "left_anti") if key_cols else existing_df,
        incoming_df,
    ]
    return days, DataFrame.union(
        *(df.select(*map(quoted, schema.names)) for df in output_dfs)
    )


def _build_odds_columns(files: DataFrame) -> dict[str, Column]:
    """Build an odds scrape's columns, prefixing venue names that are reserved in the archive."""
    venues = [
        name
        for name in header_names(files, skipped=1)
        if name not in ("answer", "state")
    ]
    quotes = F.map_from_entries("extras")
    columns = {
        "scrape_id": F.col("file_id"),
        "scraped_at": F.col("landed_at"),
        "row_label": F.col("_record") - 1,
    }
    for venue in venues:
        is_reserved = venue in TABLES["odds_scrapes"] or venue[:1] in ("", "_")
        columns[f"venue_{venue}" if is_reserved else venue] = F.try_element_at(
            quotes, F.lit(venue)
        )
    return columns


def _add_venue_fields(schema: StructType, names: list[str]) -> StructType:
    existing_names = [name.lower() for name in schema.names]
    new_fields = [
        StructField(name, StringType()) for name in names if name not in existing_names
    ]
    insert_index = existing_names.index("state")
    return StructType(
        [*schema.fields[:insert_index], *new_fields, *schema.fields[insert_index:]]
    )
