"""Storage for ingested feeds: typed tables, a file manifest and quarantined records.

Each load creates a new version of the store's directory, so its outputs are committed atomically::

    landing/<feed>/            raw downloaded files
    <feed>/_kind=row/          the feed's typed rows
    <feed>/_kind=bad_record/   rejected records, with a reason
    manifest/                  one row per file, with the reason if it was rejected

Compaction merges the tables of multiple loads into one version, excluding the raw files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.operators.groups import first_rows
from tossup.operators.joins import aggregate_for_skew_join
from tossup.operators.reshape import union_by_name
from tossup.session import run_together
from tossup.sources.csv_files import CsvLayout
from tossup.sources.folders import make_folder
from tossup.sources.json_files import FieldsLayout, MarketLayout
from tossup.sources.landing import OTHER_FEEDS, land_files, read_landed
from tossup.sources.parsed import BAD_RECORD, PARSE_ERROR_SCHEMA, FILE, ROW
from tossup.sources.schemas import TABLES, column_types
from tossup.sources.scratch import materialize, materialize_with, write_and_read
from tossup.sources.versions import Version, compact, live_versions, new_version
from tossup.spec import DEFAULT_SPEC, ContestSpec

_POLL_COLUMNS = (
    "question_id",
    "state",
    "pollster",
    "created_at",
    "end_date",
    "answer",
    "candidate_name",
    "pct",
)
_MANIFEST_SCHEMA = (
    "file_id bigint, feed string, file_name string, landed_at timestamp_ntz, size_bytes bigint, "
    "digest string, path string, is_loaded boolean, reason string, rows_loaded bigint, "
    "records_rejected bigint, header array<string>"
)
_CONTENT_KEY = ["digest", "feed"]

Layout = CsvLayout | MarketLayout

# Input size per parsing task. Spark's default would start a task for every 32 small files.
_BYTES_PER_TASK = 64 * 2**20
_MIN_BYTES_PER_TASK = 2**20
_FILE_OPEN_COST_BYTES = 2**12


def feed_layouts(spec: ContestSpec = DEFAULT_SPEC) -> dict[str, Layout]:
    """Return the file layout used to parse each feed."""
    return {
        "market": MarketLayout(),
        "polls": CsvLayout(column_types("polls", *_POLL_COLUMNS)),
        "averages": CsvLayout(
            {k: v for k, v in TABLES["poll_averages"].items() if k != "cycle"}
        ),
        "model_a": CsvLayout(TABLES["model_a_runs"]),
        "model_b": CsvLayout(
            column_types("model_b_runs", "state", "date", "projected_win_prob"),
            zip_member=spec.model_b_member,
        ),
        "odds": CsvLayout(
            column_types("odds_scrapes", "state", "answer"), indexed=True
        ),
    }


def complete_layouts(spec: ContestSpec = DEFAULT_SPEC) -> dict[str, Layout]:
    """Return `feed_layouts` that accept the same files and keep all fields as strings in ``extras``."""
    return {
        feed: (
            replace(layout, all_fields=True)
            if isinstance(layout, CsvLayout)
            else FieldsLayout()
        )
        for feed, layout in feed_layouts(spec).items()
    }


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate manifest rows by feed and content digest, keeping the lowest ``file_id``."""
    return first_rows(files, _CONTENT_KEY, ["file_id"], 1, "_place").drop("_place")


def with_null_file_metadata(rows: DataFrame) -> DataFrame:
    """Add a null ``file_id`` and ``landed_at`` to archived rows so downloads take precedence."""
    return rows.selectExpr(
        "*",
        "CAST(NULL AS bigint) AS file_id",
        "CAST(NULL AS timestamp_ntz) AS landed_at",
    )


class FeedStore:
    """A store with one typed table per feed that ingests each download only once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: ContestSpec = DEFAULT_SPEC,
        compact_after: int = 16,
        layouts: Mapping[str, Layout] | None = None,
    ) -> None:
        self._compact_after = compact_after
        self._spark = spark
        self._folder = folder
        self.layouts = layouts or feed_layouts(spec)
        self._schemas = {"manifest": _MANIFEST_SCHEMA}
        for feed, layout in self.layouts.items():
            self._schemas[f"{feed}/_kind={ROW}"] = f"file_id bigint, {layout.schema}"
            self._schemas[f"{feed}/_kind={BAD_RECORD}"] = (
                f"file_id bigint, {PARSE_ERROR_SCHEMA}"
            )

    def load(
        self,
        downloads: DataFrame,
        feeds: Sequence[str] | None = None,
        skip_duplicates: bool = False,
    ) -> None:
        """Land and parse downloads with a new ``file_id``, optionally limited to ``feeds``.

        With ``skip_duplicates``, a file whose feed and content have been seen before is recorded
        in the manifest but not parsed. Malformed files and records never fail the load.
        """
        compact(self._spark, self._folder, self._compact_after, self._merge)
        if feeds is not None:
            downloads = downloads.filter(F.col("feed").isin(*feeds))
        feeds = list(feeds or self.layouts)
        known_files = self.known_files()
        if known_files is not None:
            downloads = downloads.join(known_files, "file_id", "left_anti")

        with new_version(self._spark, self._folder, "load") as path:
            file_metadata, bytes_by_feed = self._land(downloads, path, feeds)
            ids_to_parse = (
                self._first_deliveries(file_metadata, known_files)
                if skip_duplicates
                else None
            )
            active_feeds = [feed for feed in feeds if bytes_by_feed[feed]] or feeds[:1]
            parse_results = run_together(
                self._spark,
                lambda feed: self._parse(path, feed, bytes_by_feed[feed], ids_to_parse),
                active_feeds,
            )
            _build_manifest(
                file_metadata, union_by_name(parse_results), ids_to_parse
            ).write.parquet(f"{path}/manifest")
            for part in self._schemas:
                make_folder(self._spark, f"{path}/{part}")

    def table(self, feed: str) -> DataFrame:
        """Return all rows of a feed, each with its source ``file_id``."""
        return self._read(f"{feed}/_kind={ROW}")

    def dated_table(self, feed: str, files: DataFrame | None = None) -> DataFrame:
        """Return a feed's rows with ``landed_at``, optionally limited to the manifest ``files``."""
        files = self.manifest() if files is None else files
        return self.table(feed).join(files.select("file_id", "landed_at"), "file_id")

    def manifest(self) -> DataFrame:
        """Return one row per download. ``is_loaded`` is false for skipped duplicates."""
        return self._read("manifest")

    def accepted_originals(self) -> DataFrame:
        """Return the manifest, excluding rejected files and duplicates."""
        return deduplicate_files(self.manifest().filter("reason IS NULL"))

    def fresh_contents(self, new_files: DataFrame) -> DataFrame:
        """Return the `accepted_originals` listed in ``new_files``, along with their duplicates.

        Files are matched on ``file_id``. ``is_original`` is false for the duplicates.
        """
        accepted_files = self.manifest().filter("reason IS NULL")
        originals = aggregate_for_skew_join(
            accepted_files, _CONTENT_KEY, F.min("file_id").alias("first_id")
        )
        new_originals = originals.join(
            new_files.selectExpr("file_id AS first_id"), "first_id", "left_semi"
        )
        matched_files = accepted_files.join(new_originals, _CONTENT_KEY)
        return materialize(
            matched_files.selectExpr("*", "file_id = first_id AS is_original")
        )

    def known_files(self) -> DataFrame | None:
        """Return the manifest, or None before the first load."""
        return self.manifest() if live_versions(self._spark, self._folder) else None

    def quarantine(self) -> DataFrame:
        """Return rejected files and records with their reasons. ``record`` is null for files."""
        rejected_files = (
            self.manifest()
            .filter("reason IS NOT NULL")
            .select("file_id", "feed", "reason")
        )
        rejected_records = [
            self._read(f"{feed}/_kind={BAD_RECORD}")
            .toDF("file_id", "reason", "record", "fields")
            .withColumn("feed", F.lit(feed))
            for feed in self.layouts
        ]
        return union_by_name([rejected_files, *rejected_records])

    def _read(self, part: str, versions: Sequence[Version] = ()) -> DataFrame:
        versions = versions or live_versions(self._spark, self._folder)
        paths = [f"{version.path}/{part}" for version in versions]
        return self._spark.read.schema(self._schemas[part]).parquet(*paths)

    def _merge(self, versions: list[Version], path: str) -> None:
        def rewrite(part: str) -> None:
            self._read(part, versions).hint("rebalance").write.parquet(f"{path}/{part}")

        run_together(self._spark, rewrite, self._schemas)

    def _land(
        self, downloads: DataFrame, path: str, feeds: Sequence[str]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Write the raw files and return their metadata and each feed's read cost in bytes."""
        read_cost = F.col("size_bytes") + _FILE_OPEN_COST_BYTES
        cost_aggregates = [
            F.zeroifnull(F.sum(F.when(F.col("feed") == feed, read_cost))).alias(feed)
            for feed in feeds
        ]
        return materialize_with(
            land_files(downloads, f"{path}/landing", feeds), *cost_aggregates
        )

    @staticmethod
    def _first_deliveries(
        file_metadata: DataFrame, known_files: DataFrame | None
    ) -> DataFrame:
        unique_files = deduplicate_files(file_metadata)
        if known_files is not None:
            unique_files = unique_files.join(
                known_files.filter("is_loaded"), _CONTENT_KEY, "left_anti"
            )
        return unique_files.select("file_id")

    def _parse(
        self, path: str, feed: str, input_bytes: int, ids_to_parse: DataFrame | None
    ) -> DataFrame:
        """Write a feed's rows and parse errors in one pass, and return their status columns."""
        parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = max(
            input_bytes // _BYTES_PER_TASK,
            min(parallelism, input_bytes // _MIN_BYTES_PER_TASK),
            1,
        )
        files = read_landed(self._spark, f"{path}/landing", feed).coalesce(
            num_partitions
        )
        if ids_to_parse is not None:
            files = files.join(ids_to_parse, "file_id", "left_semi")
        layout = self.layouts[feed]
        parsed_df = (
            layout.parse(files, num_partitions)
            if isinstance(layout, CsvLayout)
            else layout.parse(files)
        )
        stored_df = write_and_read(parsed_df, f"{path}/{feed}", ["_kind"])
        return stored_df.select("file_id", "_kind", "_reason", "_fields")


def _build_manifest(
    file_metadata: DataFrame, parsed_df: DataFrame, ids_to_parse: DataFrame | None
) -> DataFrame:
    file_stats = parsed_df.groupBy("file_id").agg(
        F.expr(f"count_if(_kind = '{ROW}') AS rows_loaded"),
        F.expr(f"count_if(_kind = '{BAD_RECORD}') AS records_rejected"),
        F.expr(f"max(_reason) FILTER (WHERE _kind = '{FILE}') AS verdict"),
        F.expr(f"max(_fields) FILTER (WHERE _kind = '{FILE}') AS header"),
    )
    files = file_metadata.join(file_stats, "file_id", "left")
    if ids_to_parse is None:
        files = files.withColumn("is_wanted", F.lit(True))
    else:
        files = files.join(
            ids_to_parse.withColumn("is_wanted", F.lit(True)), "file_id", "left"
        )
    return files.selectExpr(
        *file_metadata.columns,
        "is_wanted IS NOT NULL AS is_loaded",
        f"""CASE WHEN is_wanted IS NULL THEN NULL
                 WHEN startswith(path, '{OTHER_FEEDS}/') THEN 'unknown feed'
                 WHEN size_bytes = 0 THEN 'empty file'
                 WHEN rows_loaded IS NULL THEN raise_error('a landed file has vanished: ' || path)
                 ELSE verdict END AS reason""",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "coalesce(records_rejected, 0) AS records_rejected",
        "header",
    )
