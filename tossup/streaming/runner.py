"""Read tables as streams and run checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from math import ceil
from threading import Event, Lock

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tossup.functions.names import quoted
from tossup.operators.columns import require_columns
from tossup.plans.odds import venue_columns
from tossup.session import default_settings, run_together
from tossup.sources.archive import (
    read_table,
    require_market_fields,
    require_market_schema,
    table_path,
)
from tossup.sources.folders import list_data_files, is_folder, glob_paths
from tossup.sources.landing import FILE_SCHEMA
from tossup.sources.layouts import read_one_file_per_schema
from tossup.sources.schemas import PRICE_FIELDS, TABLES
from tossup.sources.stored import KeyedTable
from tossup.sources.versions import current_path, live_versions, new_version

# Builds a stream from `StreamRun.open`. Called again whenever an input schema gains a column.
StreamBuilder = Callable[[], DataFrame]

# State grows with the number of keys, so keep it on disk in RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics costs an extra lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevents queries that start concurrently from reverting each other's state store settings.
_QUERY_START_LOCK = Lock()
_MIN_ROWS_PER_FILE = 2_000


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    The initial backlog is processed in about ``batches`` micro-batches, regardless of file count.
    The query then stops, unless ``every`` sets a trigger interval (such as ``"1 minute"``) at which
    to poll for new files.

    ``max_files`` caps the files per batch, which can increase the number of batches. Note that a job
    which publishes its full result after each batch then takes time quadratic in its backlog.
    """

    batches: int = 3
    max_files: int | None = None
    every: str | None = None


DEFAULT_TRIGGER_CONFIG = TriggerConfig()


@dataclass
class _WatchedFolder:
    """A table's source folder, the columns its stream reads, and the files already validated."""

    spark: SparkSession
    name: str
    path: str
    columns: Sequence[str]
    prices: Iterable[str]
    inspected: set[str]

    def unread_venues(self) -> list[str]:
        """Validate the files added since the last call and return any new venue columns."""
        new_files = set(list_data_files(self.spark, self.path)) - self.inspected
        self.inspected |= new_files
        venues = []
        for file_df in read_one_file_per_schema(
            self.spark, self.path, only=list(new_files)
        ):
            require_columns(file_df, TABLES[self.name], self.name)
            if self.name == "market_snapshots":
                require_market_schema(file_df, self.prices)
            elif self.name == "odds_scrapes":
                venues += venue_columns(file_df)
        return _unknown_names(venues, self.columns)


class StreamRun:
    """A streaming job that reads ``data_dir`` and writes its checkpoint and tables to ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self._pace = pace
        self._watched: dict[str, _WatchedFolder] = {}
        self._found_venues: list[str] = []
        self._has_ended = Event()

    def branch(self, name: str) -> StreamRun:
        """Create a run for another query in this job, with its checkpoint in a subfolder."""
        child_run = StreamRun(
            self.spark, self.data_dir, f"{self.folder}/{name}", self._pace
        )
        child_run._has_ended = self._has_ended
        return child_run

    def in_series(self, *stages: Callable[[], object]) -> None:
        """Run chained stages in order or, with a trigger interval, concurrently until one ends."""

        def run_stage(stage: Callable[[], object]) -> None:
            try:
                stage()
            finally:
                self._has_ended.set()

        if not self._pace.every:
            for stage in stages:
                stage()
            return
        # Run the last stage in the calling thread so that an interrupt stops all stages.
        with ThreadPoolExecutor(1) as pool:
            upstream_future = pool.submit(
                run_together, self.spark, run_stage, stages[:-1]
            )
            run_stage(stages[-1])
            upstream_future.result()

    def open(
        self,
        name: str,
        venues: Sequence[str] = (),
        prices: Iterable[str] = PRICE_FIELDS,
    ) -> DataFrame:
        """Read an input table as a stream with its declared types; extra columns are strings.

        A folder is watched in place and may be empty. A single file is split once into several
        files, which are then streamed. The odds schema includes ``venues`` in addition to those
        found in its files. Market files must contain the ``prices`` fields.
        """
        path = table_path(self.data_dir, name)
        types = TABLES[name]
        columns, files = list(types), list_data_files(self.spark, path)
        if files:
            table = require_columns(
                read_table(self.spark, self.data_dir, name), types, name
            )
            columns = list(table.columns)
            if name == "market_snapshots":
                require_market_fields(self.spark, self.data_dir, prices)
        if name == "odds_scrapes":
            insert_at = [column.lower() for column in columns].index("state")
            columns[insert_at:insert_at] = _unknown_names(
                [*venues, *self._found_venues], columns
            )
        if files and not is_folder(self.spark, path):
            path = self._cut_into_files(table, f"{self.folder}/inbox/{name}")
        else:
            self._watched[name] = _WatchedFolder(
                self.spark, name, path, columns, prices, {*files}
            )
        schema = ", ".join(
            f"{quoted(c)} {types.get(c.lower(), 'string')}" for c in columns
        )
        return self.follow(path, schema)

    def follow(self, folder: str, schema: str, batches: int | None = None) -> DataFrame:
        """Stream the Parquet files in a folder. ``batches`` overrides `TriggerConfig.batches`."""
        return self._reader(folder, batches).schema(schema).parquet(folder)

    def open_files(self, pattern: str) -> DataFrame:
        """Stream the ``path`` of each non-empty file that matches a glob pattern."""
        return _read_file_paths(self._reader(pattern), pattern)

    def open_counted_files(self, pattern: str, file_count: int) -> DataFrame:
        """Like `open_files`, for flat folders with a known ``file_count`` (including empty files).

        Skips both the listing needed to count the files and Spark's partition discovery.
        """
        return _read_file_paths(
            self._paced_reader(file_count).option("recursiveFileLookup", True), pattern
        )

    def drain(
        self,
        build_stream: StreamBuilder,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint.

        If no file has arrived yet, one empty batch is processed so that the outputs exist.

        Spark fixes a stream's schema at startup, so the footers of new files are checked before
        each batch. A missing required column fails the job. A new venue column aborts the batch
        before anything is written, and the query restarts to replay it with the extended schema.
        """
        n_venues = len(self._found_venues)

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for folder in self._watched.values():
                self._found_venues += folder.unread_venues()
            if new_venues := self._found_venues[n_venues:]:
                raise RuntimeError(
                    f"the stream starts again to read {', '.join(new_venues)}"
                )
            process_batch(batch_df, batch_id)

        stream = build_stream()
        while True:
            try:
                self._run(
                    stream.writeStream.outputMode(mode).foreachBatch(
                        validate_and_process
                    )
                )
                break
            except StreamingQueryException:
                if len(self._found_venues) == n_venues:
                    raise
            stream, n_venues = build_stream(), len(self._found_venues)
        if not glob_paths(self.spark, f"{self.folder}/checkpoint/commits/[0-9]*"):
            process_batch(self.spark.createDataFrame([], stream.schema), -1)

    def append(self, stream: DataFrame) -> DataFrame:
        """Append every batch to a Parquet table exactly once, and return the table."""
        path = f"{self.folder}/table"
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream.schema).parquet(path)

    def upsert(
        self,
        build_stream: StreamBuilder,
        keys: Sequence[str],
        *upstream: Callable[[], object],
    ) -> DataFrame:
        """Upsert the aggregate rows updated by each batch, and return the table."""
        table = KeyedTable(self.spark, f"{self.folder}/table", keys)
        # Don't skip replayed batches: the upsert is idempotent and the state store needs them to run.
        run_query = partial(
            self.drain, build_stream, lambda df, _: table.upsert(df), "update"
        )
        self.in_series(*upstream, run_query)
        return table.read()

    def _reader(self, path: str, batches: int | None = None) -> DataStreamReader:
        return self._paced_reader(len(list_data_files(self.spark, path)), batches)

    def _paced_reader(
        self, file_count: int, batches: int | None = None
    ) -> DataStreamReader:
        limits = (
            ceil(file_count / (batches or self._pace.batches)),
            self._pace.max_files,
        )
        # By default, Spark ignores files over a week older than the newest one, and limits every
        # other batch to the 10,000 files cached from the previous listing.
        reader = self.spark.readStream.options(maxFileAge="36500d", maxCachedFiles=0)
        max_files = min(filter(None, limits), default=None)
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.every
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        with _QUERY_START_LOCK, default_settings(self.spark, _STATE_SETTINGS):
            query = writer.start()
        try:
            while not (query.awaitTermination(timeout=1) or self._has_ended.is_set()):
                continue
        finally:
            query.stop()

    def _cut_into_files(self, df: DataFrame, staging_dir: str) -> str:
        if not live_versions(self.spark, staging_dir):
            rows_per_batch = max(ceil(df.count() / self._pace.batches), 1)
            cores = self.spark.sparkContext.defaultParallelism
            n_files = min(ceil(rows_per_batch / _MIN_ROWS_PER_FILE), cores)
            with new_version(self.spark, staging_dir) as path:
                df.write.option(
                    "maxRecordsPerFile", ceil(rows_per_batch / n_files)
                ).parquet(path)
        return current_path(self.spark, staging_dir)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    Spark's streaming deduplication shuffles every duplicate of a row to one task, so rows are first
    deduplicated locally within each input partition.
    """
    return deduplicate_locally(stream).dropDuplicates()


def deduplicate_locally(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch, without a shuffle."""
    return stream.mapInArrow(_distinct_per_batch, stream.schema)


def _read_file_paths(reader: DataStreamReader, pattern: str) -> DataFrame:
    return reader.format("binaryFile").schema(FILE_SCHEMA).load(pattern).select("path")


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _unknown_names(names: Iterable[str], known: Iterable[str]) -> list[str]:
    """Return the distinct names that are not in ``known``, ignoring case."""
    known_lower = {name.lower() for name in known}
    return list(
        {
            name.lower(): name for name in names if name.lower() not in known_lower
        }.values()
    )
