"""Jobs that ingest downloaded files into typed tables.

Each job lands the raw files, quarantines malformed input and skips any ``file_id`` that is
already loaded. See `tossup.sources.feed_store` for the layout of the output folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tossup.functions.dates import parse_date
from tossup.incremental import rollover
from tossup.jobs.inputs import load_downloads
from tossup.operators.columns import require_columns
from tossup.operators.reshape import union_by_name
from tossup.plans import quality
from tossup.session import run_together
from tossup.sources.archive import read_downloads, read_tables, require_market_fields
from tossup.sources.daily_archives import PARTITION_DATE_COLUMNS, DailyArchives
from tossup.sources.feed_store import FeedStore, complete_layouts
from tossup.sources.schemas import PRICE_FIELDS, TABLES
from tossup.sources.scratch import output_folder
from tossup.spec import DEFAULT_SPEC, ContestSpec
from tossup.streaming.downloads import stream_downloads
from tossup.streaming.runner import TriggerConfig, StreamRun

_TWO_BATCHES = TriggerConfig(batches=2)


def ingest_market_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the market's nested JSON documents, flattened to one row per contract."""
    return _ingest(spark, data_dir, output_dir, "market")


def ingest_polls_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest poll CSV files with any column order, keeping only the columns used downstream."""
    return _ingest(spark, data_dir, output_dir, "polls")


def ingest_averages_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the published polling averages and parse their dates."""
    return _ingest(spark, data_dir, output_dir, "averages").select(
        "file_id",
        "state",
        "modeldate",
        parse_date("modeldate").alias("model_date"),
        "candidate_name",
        "pct_estimate",
        "pct_trend_adjusted",
    )


def ingest_model_a_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest model A's wide-format CSV files, which contain forecasts for both sides."""
    return _ingest(spark, data_dir, output_dir, "model_a")


def ingest_model_b_zip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Ingest only the forecast CSV member from each of model B's ZIP archives."""
    return _ingest(spark, data_dir, output_dir, "model_b", spec)


def ingest_odds_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest odds CSV files with varying venue columns, formatting quotes as ``venue=quote``."""
    return _ingest(spark, data_dir, output_dir, "odds").selectExpr(
        "file_id",
        "state",
        "answer",
        "size(extras) AS quote_count",
        "array_join(transform(extras, q -> concat(q.name, '=', q.value)), ';') AS quotes",
    )


def feed_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Ingest all feeds and report each file's load status, duplicate status and row count."""
    return quality.file_audit(
        load_downloads(spark, data_dir, output_dir, spec).manifest()
    )


def feed_layout_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Ingest all fields and report schema drift: each field's first appearance and fill rate."""
    output_path = output_folder(spark, output_dir, "feed_layout_drift")
    store = FeedStore(spark, output_path, layouts=complete_layouts(spec))
    store.load(read_downloads(spark, data_dir, store.known_files()))
    feed_dfs = {feed: store.table(feed) for feed in store.layouts}
    return quality.layout_drift(store.manifest(), feed_dfs)


def archive_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    downloads_dir: str | None = None,
    pace: TriggerConfig = _TWO_BATCHES,
) -> DataFrame:
    """Merge the downloads of all six feeds into the archives and return daily row counts.

    The first run initializes the archives from ``data_dir``. Downloads are read from
    ``downloads_dir``, which defaults to ``data_dir``. Any batch job can use the ``archives``
    subfolder as its ``data_dir``.
    """
    output_path = output_folder(spark, output_dir, "archive_rollover")
    archives = DailyArchives(spark, f"{output_path}/archives")
    if not all(map(archives.has, PARTITION_DATE_COLUMNS)):
        require_market_fields(spark, data_dir, PRICE_FIELDS)
        tables = zip(
            PARTITION_DATE_COLUMNS,
            read_tables(spark, data_dir, *PARTITION_DATE_COLUMNS),
            strict=True,
        )
        validated_tables = {
            name: require_columns(df, TABLES[name], name) for name, df in tables
        }
        rollover.initialize_archives(archives, validated_tables)
    store = FeedStore(
        spark, f"{output_path}/downloads", layouts=rollover.get_archive_layouts(spec)
    )
    run = StreamRun(spark, downloads_dir or data_dir, output_path, pace)
    stream_downloads(run, store, partial(rollover.fold_in, archives, store))
    return union_by_name(
        run_together(
            spark, partial(rollover.day_counts, archives), PARTITION_DATE_COLUMNS
        )
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: str,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    return load_downloads(spark, data_dir, output_dir, spec, [feed]).table(feed)
