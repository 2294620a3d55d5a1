"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import hostile
from tests.builders import write_tables
from tests.support import get_sample_dir
from tossup.session import build_session
from tossup.sources.scratch import release_scratch

# Each Hypothesis example runs a Spark job, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session tuned for many small jobs, in a time zone with a mid-campaign DST change."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:TieredStopAtLevel=1 "
                "-XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema), schema_ddl
        )

    return create_df


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing the sample tables."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables dominated by ties, boundary cases and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **hostile.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
