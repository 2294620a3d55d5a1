"""Manage custom per-key state in Spark's state store and chain stateful streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from tossup.sources.folders import make_folder
from tossup.streaming.runner import StreamRun

# Takes a key's state rows and new input rows. Returns the updated state rows and the output rows.
StateUpdateFunction = Callable[
    [list[dict], Iterator[dict]], tuple[list[dict], list[dict]]
]


def update_state_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    update_fn: StateUpdateFunction,
    row_schema: str,
) -> DataFrame:
    """Apply ``update_fn`` to each key in a batch and emit the key with its output ``rows``.

    ``row_schema`` is the type of one output row. Rows are JSON-encoded, so times must be numeric.
    """

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        new_rows = (
            json.loads(row_json) for chunk in chunks for row_json in chunk["row"]
        )
        state_rows, output_rows = update_fn(
            json.loads(state.get[0]) if state.exists else [], new_rows
        )
        state.update((json.dumps(state_rows),))
        yield pd.DataFrame([(*key, json.dumps(output_rows))], columns=[*keys, "rows"])

    values = F.struct(*(name for name in stream.columns if name not in keys))
    output_schema = StructType(
        [*stream.select(*keys).schema, StructField("rows", StringType())]
    )
    return (
        stream.select(
            *keys, F.to_json(values, {"ignoreNullFields": "false"}).alias("row")
        )
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state,
            output_schema,
            "kept string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("rows", F.from_json("rows", f"array<{row_schema}>"))
    )


class StreamStage:
    """One stage of a job: its query's ``run`` and the staging folder that the next stage reads.

    Spark cannot chain two aggregations without a watermark, so each stateful stage is a separate
    query. Delivery is at-least-once: the next stage must handle duplicates from replayed batches.
    """

    def __init__(self, job: StreamRun, name: str, schema: str) -> None:
        self.run = job.branch(name)
        self._folder = make_folder(job.spark, f"{self.run.folder}/relayed")
        self._schema = schema

    def send(self, batch_df: DataFrame) -> None:
        """Append a batch to the staging folder."""
        batch_df.write.mode("append").parquet(self._folder)

    def received(self) -> DataFrame:
        """Read the staging folder as a stream, using the largest batches allowed."""
        return self.run.follow(self._folder, self._schema, batches=1)
