"""File listing and metadata file helpers that use Hadoop to support any path Spark can read."""

from __future__ import annotations

from contextlib import closing
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(jvm_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the fully qualified paths of the files Spark would read at a path or glob pattern."""
    if "*" in path and not glob_paths(spark, path):
        return []
    input_files = spark.read.format("binaryFile").load(path)._jdf.inputFiles()
    # Join the URIs in the JVM to avoid one Py4J call per file.
    uris = (
        _java_class(spark, "scala.Predef").genericWrapArray(input_files).mkString(" ")
    )
    return [unquote(uri) for uri in uris.split(" ") if uri]


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string."""
    filesystem, jvm_path = hadoop_path(spark, path)
    input_file_class = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_class = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(input_file_class.fromPath(jvm_path, filesystem.getConf()))
    ) as reader:
        return reader.getFileMetaData().getSchema().toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.isDirectory(jvm_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its filesystem scheme."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its `qualified_path`."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)
    return filesystem.makeQualified(jvm_path).toString()


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the text last written by `replace_note`, or an empty string if there is none."""
    filesystem, target_path, ready_path, _ = _metadata_file_paths(spark, path)
    for jvm_path in (target_path, ready_path):
        if filesystem.exists(jvm_path):
            with closing(filesystem.open(jvm_path)) as stream:
                return bytes(stream.readAllBytes()).decode()
    return ""


def replace_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small metadata file so readers see the old or new content, even after a crash."""
    filesystem, target_path, ready_path, temp_path = _metadata_file_paths(spark, path)
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.rename(temp_path, target_path):
        return
    # A plain rename cannot overwrite on this filesystem. An overwriting rename may not be atomic,
    # so readers fall back to ``ready_path`` while the target is missing.
    rename_enum = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = _java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context = file_context.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(temp_path, ready_path, rename_options)
    file_context.rename(ready_path, target_path, rename_options)


def _metadata_file_paths(spark: SparkSession, path: str) -> tuple[Any, Any, Any, Any]:
    """Return the filesystem and the target, ready and temporary paths for a metadata file.

    Local paths use the raw filesystem to avoid checksum files, which would need a second rename.
    """
    filesystem, target_path = hadoop_path(spark, path)
    if filesystem.getUri().getScheme() == "file":
        filesystem = filesystem.getRawFileSystem()
    return (
        filesystem,
        target_path,
        target_path.suffix(".ready"),
        target_path.suffix(f".{uuid4().hex}"),
    )


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
