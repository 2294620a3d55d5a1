"""Stream files from the download folders and load each micro-batch into a feed store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.session import default_settings
from tossup.sources.archive import find_drop_folder, read_downloads
from tossup.sources.feed_store import FeedStore
from tossup.sources.folders import list_data_files, make_folder
from tossup.sources.landing import list_batch_files, land_files, with_file_ids
from tossup.sources.scratch import materialize
from tossup.sources.stored import AppendTable
from tossup.streaming.runner import StreamRun

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_downloads(
    run: StreamRun,
    store: FeedStore,
    after_load: Callable[[DataFrame], object],
    feeds: Sequence[str] | None = None,
) -> None:
    """Load each batch of files for all or selected feeds, then pass its file ids to ``after_load``.

    The last batch is replayed after a restart, so ``after_load`` must be idempotent.
    Downloads stored in a table are first landed as files in folders that the stream
    already monitors.
    """
    folder, manifest_df = find_drop_folder(run.spark, run.data_dir), None
    parallelism = run.spark.sparkContext.defaultParallelism
    if folder is None:
        folder = make_folder(run.spark, f"{run.folder}/inbox/feed_files")
        manifest_df = _land_new_downloads(run, folder, list(store.layouts), feeds)

    def open_file_stream() -> DataFrame:
        if manifest_df is None:
            return run.open_files(f"{folder}/*")
        return run.open_counted_files(f"{folder}/*", manifest_df.count())

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Coalesce because Spark sizes these tasks for reading the files, but only paths are needed.
        paths_df = batch_df.coalesce(parallelism)
        if manifest_df is None:
            files_df = materialize(
                with_file_ids(list_batch_files(folder, paths_df), store.known_files())
            )
        else:
            # The stream emits no row for an empty file, so include empty files in every batch.
            matched_df = manifest_df.join(
                paths_df, F.col("origin") == F.col("path"), "left_semi"
            )
            files_df = matched_df.filter("size > 0").union(
                manifest_df.filter("size = 0")
            )
            files_df = materialize(files_df.repartition(parallelism, "file_id"))
        store.load(files_df, feeds)
        after_load(files_df.select("file_id"))

    # Cap listing parallelism, or Spark launches one task per file just to look up its size.
    with default_settings(run.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}):
        run.drain(open_file_stream, load_batch)


def _land_new_downloads(
    run: StreamRun, folder: str, known_feeds: Sequence[str], feeds: Sequence[str] | None
) -> DataFrame:
    """Write the table's new downloads to the folder and return a manifest of all landed files."""
    downloads_df = read_downloads(run.spark, run.data_dir)
    if feeds is not None:
        downloads_df = downloads_df.filter(F.col("feed").isin(*feeds))
    manifest = AppendTable(run.spark, f"{run.folder}/inbox/receipts")
    if manifest.exists():
        downloads_df = downloads_df.join(manifest.read(), "file_id", "left_anti")
    elif not list_data_files(run.spark, f"{folder}/*"):
        run.drain(
            lambda: run.open_files(f"{folder}/*"), lambda batch_df, batch_id: None
        )
    manifest.append(land_files(downloads_df, folder, known_feeds))
    origin = F.concat(F.lit(f"{folder}/"), "path").alias("origin")
    size = F.col("size_bytes").alias("size")
    return manifest.read().select(
        "file_id", "feed", "file_name", "landed_at", size, origin
    )
