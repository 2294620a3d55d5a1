"""Detect schema drift across the files in a Parquet directory.

Spark uses either one file's schema or the merged schema, and fills missing columns with nulls.
Neither reveals that a feed stopped sending a field, so this module inspects every file's footer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.session import run_together
from tossup.sources.folders import list_data_files, qualified_path, parquet_schema
from tossup.sources.task_files import TaskFiles


def read_one_file_per_schema(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> list[DataFrame]:
    """Return a DataFrame for one sample file per distinct schema, including partition columns.

    No rows are read. Executors read the footers with PyArrow. If ``only`` selects a subset of
    `list_data_files`, or PyArrow cannot access the filesystem, driver threads read them via Hadoop.
    """
    if only is None and _is_accessible(qualified_path(spark, folder)):
        paths = spark.read.format("binaryFile").load(folder).select("path")
        schemas = paths.mapInArrow(_with_file_schema, "path string, layout string")
        sample_paths = [
            path for _, path in schemas.groupBy("layout").agg(F.min("path")).collect()
        ]
    else:
        paths = sorted(
            list_data_files(spark, folder) if only is None else only, reverse=True
        )
        schemas = run_together(spark, partial(parquet_schema, spark), paths)
        sample_paths = dict(zip(schemas, paths, strict=True)).values()
    return [
        spark.read.option("basePath", folder).parquet(path)
        for path in sorted(sample_paths)
    ]


def _is_accessible(folder: str) -> bool:
    try:
        TaskFiles().locate(folder)
    except (pa.ArrowException, OSError):
        return False
    return True


def _with_file_schema(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task_files = TaskFiles()

    def read_file_schema(path: str) -> str:
        with task_files.open(path) as file:
            return str(pa.struct(pq.read_schema(file)))

    for batch in batches:
        schemas = [read_file_schema(path) for path in batch["path"].to_pylist()]
        yield batch.append_column("layout", pa.array(schemas, pa.string()))
