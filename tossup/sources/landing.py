"""Write downloads to per-feed landing directories and discover files in per-feed directories.

A download is a row with either raw bytes in ``content`` or a source file path in ``origin``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.sources.folders import make_folder, glob_paths
from tossup.sources.task_files import TaskFiles

# Files from unrecognized feeds are kept in this subdirectory for inspection.
OTHER_FEEDS = "other"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_DROPPED_FILE_KEY = ("feed", "file_name", "landed_at")
_IDS_PER_SECOND = 10**9
_BLOCK_BYTES = 1 << 20


def land_files(downloads: DataFrame, folder: str, feeds: Sequence[str]) -> DataFrame:
    """Return a metadata DataFrame that writes ``<folder>/<feed>/<file_id>_<name>`` when evaluated.

    Each file is written by the task that reads its row, so content is never shuffled. The result
    has the download's columns, with ``size_bytes`` and ``digest`` in place of the content.
    """
    spark = downloads.sparkSession
    root = make_folder(spark, folder)
    for feed in (*feeds, OTHER_FEEDS):
        make_folder(spark, f"{root}/{feed}")

    # Feed and file names are untrusted input, so sanitize them to prevent path traversal.
    subfolder = F.when(F.col("feed").isin(*feeds), F.col("feed")).otherwise(OTHER_FEEDS)
    safe_name = "right(regexp_replace(file_name, '[^A-Za-z0-9.]', '-'), 100)"
    path = F.concat_ws("/", subfolder, F.expr(f"concat(file_id, '_', {safe_name})"))
    source = "content" if "content" in downloads.columns else "origin"
    files_to_write = downloads.select(
        "file_id", *_DROPPED_FILE_KEY, path.alias("path"), source
    )
    schema = (
        files_to_write.drop(source)
        .schema.add("size_bytes", "long")
        .add("digest", "string")
    )
    return files_to_write.mapInArrow(partial(_write_files, root, source), schema)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``content`` (read only if used) of each non-empty file."""
    return (
        spark.read.format("binaryFile")
        .schema(FILE_SCHEMA)
        .load(path)
        .drop("modificationTime")
    )


def read_landed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a feed's landed files with `read_files`, adding ``file_id`` as the first column."""
    file_id = (
        "bigint(substring_index(substring_index(path, '/', -1), '_', 1)) AS file_id"
    )
    return read_files(spark, f"{folder}/{feed}").selectExpr(file_id, "*")


def list_dropped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files at ``<folder>/<feed>/<name>`` as downloads without a ``file_id``.

    ``landed_at`` is the modification time. Unlike Spark's file listing, this includes empty files.
    """
    feed_paths = glob_paths(spark, f"{folder}/[^._]*")
    feed_indices = spark.range(len(feed_paths), numPartitions=max(len(feed_paths), 1))
    folders = feed_indices.select(
        typed_literal(feed_paths, "array<string>")[F.col("id")].alias("folder")
    )
    schema = "feed string, file_name string, landed_at timestamp_ntz, size long, origin string"
    return folders.mapInArrow(_list_folders, schema)


def list_batch_files(folder: str, paths: DataFrame) -> DataFrame:
    """List the files in a micro-batch's ``paths``, plus the empty files that the stream omits."""
    dropped_files = list_dropped_files(paths.sparkSession, folder)
    joined_df = dropped_files.join(paths, F.col("origin") == F.col("path"), "left")
    return joined_df.filter("path IS NOT NULL OR size = 0").drop("path")


def with_file_ids(dropped_files: DataFrame, known_files: DataFrame | None) -> DataFrame:
    """Assign increasing file IDs from the arrival second and a sequence number within that second.

    Files in ``known_files`` keep their existing ID. A modified file gets a new one.
    """
    files = dropped_files.withColumn("file_id", F.lit(None).cast("long"))
    if known_files is not None:
        files = dropped_files.join(
            known_files.select(*_DROPPED_FILE_KEY, "file_id"),
            list(_DROPPED_FILE_KEY),
            "full",
        )
    epoch_second = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', landed_at)"
    )
    arrival_window = Window.partitionBy(epoch_second).orderBy(
        F.asc_nulls_last("file_id"), "landed_at", "origin"
    )
    file_id = F.coalesce(
        "file_id", epoch_second * _IDS_PER_SECOND + F.row_number().over(arrival_window)
    )
    files_with_ids = files.withColumn("file_id", file_id).filter("origin IS NOT NULL")
    return files_with_ids.repartition(
        dropped_files.sparkSession.sparkContext.defaultParallelism, "origin"
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            filesystem, base_path = TaskFiles().locate(folder)
            if filesystem.get_file_info(base_path).is_file:
                continue
            file_infos = filesystem.get_file_info(fs.FileSelector(base_path))
            if files := [
                file
                for file in file_infos
                if file.is_file and file.base_name[0] not in "._"
            ]:
                mtimes_us = [file.mtime_ns // 1000 for file in files]
                yield pa.record_batch(
                    {
                        "feed": [folder.rsplit("/", 1)[1]] * len(files),
                        "file_name": [file.base_name for file in files],
                        "landed_at": pa.array(mtimes_us, pa.timestamp("us")),
                        "size": [file.size for file in files],
                        "origin": [f"{folder}/{file.base_name}" for file in files],
                    }
                )


def _write_files(
    root: str, source: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_files = TaskFiles()
    open_source = pa.BufferReader if source == "content" else task_files.open
    for batch in batches:
        sizes, digests = [], []
        for path, source_value in zip(
            batch["path"].to_pylist(), batch[source], strict=True
        ):
            digest = hashlib.sha256()
            with open_source(source_value.as_py()) as reader, task_files.create(
                f"{root}/{path}"
            ) as writer:
                while block := reader.read(_BLOCK_BYTES):
                    digest.update(block)
                    writer.write(block)
                sizes.append(writer.tell())
            digests.append(digest.hexdigest())
        file_metadata = batch.drop_columns(source).append_column(
            "size_bytes", pa.array(sizes)
        )
        yield file_metadata.append_column("digest", pa.array(digests))
