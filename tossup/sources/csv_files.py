"""Read CSV files, plain or inside ZIP archives, whose schema varies from file to file.

Spark's CSV reader applies one schema to all files by position, silently replaces invalid bytes, and
reads each multiline file in a single task. This reader splits files of any size on record
boundaries, parses the splits in parallel, and uses Spark to apply null markers and cast types.

Files must be UTF-8 with an optional byte order mark and a header; blank lines are ignored. Records
end in LF or CRLF. Quoted fields may contain commas, line feeds and doubled quotes. Columns are
resolved by name, case-insensitively.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tossup.functions.names import typed_literal, quoted
from tossup.functions.numbers import parse_double
from tossup.sources.csv_parts import plan_csv_splits
from tossup.sources.csv_records import parse_fields, parse_records
from tossup.sources.landing import read_files
from tossup.sources.parsed import (
    BAD_RECORD,
    PARSE_ERROR_SCHEMA,
    FILE,
    ROW,
    accepted_rows,
)
from tossup.sources.scratch import materialize
from tossup.sources.task_files import TaskFiles
from tossup.sources.zip_members import extract_member

NULL_MARKERS = ("", "NA", "N/A", "NaN")

_EXTRAS_TYPE = "array<struct<name: string, value: string>>"
_BAD_RECORDS_PER_BATCH = 10_000
_PARTS_PER_TASK = 8


@dataclass(frozen=True)
class CsvLayout:
    """Schema and read options for one feed's CSV files.

    ``columns`` maps each required column to its type; a file missing any of them is rejected.
    ``optional`` columns are null when missing from a file. With ``zip_member``, each file is a ZIP
    archive and only that member is read. Each task processes about ``part_bytes`` at a time.

    With ``indexed``, the first column is a row index and is dropped, and non-null fields of
    undeclared columns are stored in ``extras`` as ``(name, value)`` pairs in header order. With
    ``all_fields``, ``extras`` instead holds the raw text of every named column, declared or not,
    under its lowercase name, and ``_record`` holds each row's record number.
    """

    columns: Mapping[str, str]
    zip_member: str | None = None
    indexed: bool = False
    optional: Mapping[str, str] = field(default_factory=dict)
    all_fields: bool = False
    part_bytes: int = 16 * 2**20

    @property
    def types(self) -> dict[str, str]:
        """The data type of each required and optional column."""
        return {**self.columns, **self.optional}

    @property
    def has_extras(self) -> bool:
        """Whether the output includes an ``extras`` column."""
        return self.indexed or self.all_fields

    @property
    def schema(self) -> str:
        """The DDL schema of the data columns returned by `parse`."""
        types = (
            {**self.types, "extras": _EXTRAS_TYPE} if self.has_extras else self.types
        )
        types |= {"_record": "bigint"} if self.all_fields else {}
        return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())

    def parse(self, files: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Parse files into `tossup.sources.parsed` rows. ``num_tasks`` defaults to one per core.

        ``files`` must have a file identifier as its first column, plus ``path`` and ``length``.
        """
        num_tasks = num_tasks or files.sparkSession.sparkContext.defaultParallelism
        return self.parse_parts(
            self.parts(files, num_tasks), files.columns[0], num_tasks
        )

    def parts(self, files: DataFrame, num_tasks: int) -> DataFrame:
        """Plan splits for the files, or their ZIP members, using `plan_csv_splits`."""
        file_id_expr = f"{quoted(files.columns[0])} AS file"
        null_reason_expr = "string(NULL) AS reason"
        files = files.selectExpr(file_id_expr, "path", "length", null_reason_expr)
        if self.zip_member is not None:
            files = extract_member(files, self.zip_member)
        return plan_csv_splits(files, self.part_bytes, num_tasks)

    def parse_parts(
        self, parts: DataFrame, file_id_col: str, num_tasks: int
    ) -> DataFrame:
        """Parse splits returned by `parts`, naming the file identifier column ``file_id_col``."""
        raw_fields_ddl = "".join(
            f", _{position} string" for position in range(len(self.types))
        )
        row_ddl = (
            f"_kind string, {PARSE_ERROR_SCHEMA}, extras {_EXTRAS_TYPE}{raw_fields_ddl}"
        )
        schema = StructType([parts.schema["file"], *StructType.fromDDL(row_ddl)])
        parse_partition = partial(_parse_splits, self, to_arrow_schema(schema))
        data_columns = [
            _cast_field(F.col(f"_{position}"), dtype).alias(name)
            for position, (name, dtype) in enumerate(self.types.items())
        ]
        extras = ["extras"] if self.has_extras else []
        parsed_df = parts.repartition(num_tasks).mapInArrow(parse_partition, schema)
        file_id = F.col("file").alias(file_id_col)
        return parsed_df.select(
            file_id, "_kind", "_reason", "_record", "_fields", *data_columns, *extras
        )

    def places(self, header: list[str]) -> dict[str, int]:
        """Map each lowercase data column name to its first position in the header."""
        positions: dict[str, int] = {}
        for position in range(1 if self.indexed else 0, len(header)):
            positions.setdefault(header[position].lower(), position)
        return positions

    def complaint(self, header: list[str]) -> str | None:
        """Return a rejection reason if the header is missing required columns, otherwise None."""
        positions = self.places(header)
        missing = [name for name in self.columns if name.lower() not in positions]
        return f"the header lacks {', '.join(missing)}" if missing else None


def scan_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], keep_others: bool = True
) -> DataFrame:
    """Read the records of all valid CSV files at a path, adding each row's source ``path``.

    The columns in ``types`` are required. With ``keep_others``, all other header columns are
    appended as strings with lowercase names, except ``path`` and names starting with an underscore.
    """
    return _scan(spark, path, CsvLayout(types), keep_others)


def scan_csv_indexed(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Like `scan_csv` for files with a leading index column; other columns go to ``extras``."""
    return _scan(spark, path, CsvLayout(types, indexed=True), keep_others=False)


def scan_zip_csv(
    spark: SparkSession,
    path: str,
    member: str,
    types: Mapping[str, str],
    keep_others: bool = True,
) -> DataFrame:
    """Like `scan_csv` for one member of every ZIP archive at a path."""
    return _scan(spark, path, CsvLayout(types, zip_member=member), keep_others)


def header_names(files: DataFrame, skipped: int = 0) -> list[str]:
    """List distinct lowercase ``header`` names from index ``skipped`` on, by earliest position."""
    header_fields = files.select(F.posexplode("header").alias("place", "name")).where(
        f"place >= {skipped}"
    )
    first_positions = header_fields.groupBy("name").agg(F.min("place")).collect()
    return list(
        dict.fromkeys(
            name.lower() for name, _ in sorted(first_positions, key=lambda r: r[::-1])
        )
    )


def _scan(
    spark: SparkSession, path: str, layout: CsvLayout, keep_others: bool
) -> DataFrame:
    files = read_files(spark, path)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(total_bytes // (_PARTS_PER_TASK * layout.part_bytes), parallelism)
    splits = materialize(layout.parts(files, num_tasks).where("reason IS NULL"))
    if keep_others:
        required = [name.lower() for name in layout.columns]
        present = F.transform("header", lambda name: F.lower(name))
        missing = F.array_except(typed_literal(required, "array<string>"), present)
        valid_splits = splits.where(F.size(missing) == 0)
        extra_columns = [
            n
            for n in header_names(valid_splits)
            if n not in ("", "path", *required) and n[0] != "_"
        ]
        layout = replace(layout, optional=dict.fromkeys(extra_columns, "string"))
    return accepted_rows(layout.parse_parts(splits, "path", num_tasks))


def _cast_field(text: Column, kind: str) -> Column:
    if kind == "double":
        return parse_double(text)
    return F.when(~text.isin(*NULL_MARKERS), text).try_cast(kind)


def _parse_splits(
    layout: CsvLayout, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = TaskFiles()

    def build_batch(kind: str, file_ids: pa.Array, **columns: object) -> pa.RecordBatch:
        columns |= {"file": file_ids, "_kind": pa.repeat(kind, len(file_ids))}
        null_columns = {
            f.name: pa.nulls(len(file_ids), f.type)
            for f in schema
            if f.name not in columns
        }
        return pa.record_batch(columns | null_columns, schema=schema)

    for batch in batches:
        splits = batch.to_pylist()
        reasons = [
            split["reason"] or layout.complaint(split["header"]) for split in splits
        ]
        file_statuses = build_batch(
            FILE, batch["file"], _reason=reasons, _fields=batch["header"]
        )
        yield file_statuses.filter(batch["is_first"])
        for file_id, split, reason in zip(batch["file"], splits, reasons, strict=True):
            if not reason and split["start"] < (split["end"] or 0):
                with files.open(split["path"]) as source:
                    records = source.read_at(
                        split["end"] - split["start"], split["start"]
                    )
                for kind, columns in _parse_split(
                    records, split["header"], split["before"], layout
                ):
                    yield build_batch(
                        kind,
                        pa.repeat(file_id, len(next(iter(columns.values())))),
                        **columns,
                    )


def _parse_split(
    records: bytes, header: list[str], record_offset: int, layout: CsvLayout
) -> Iterator[tuple[str, dict]]:
    """Yield ``(kind, columns)`` for valid rows, then malformed records, omitting unused columns."""
    num_columns = len(header)
    positions = layout.places(header)
    declared = {
        f"_{i}": positions[n]
        for i, n in enumerate(map(str.lower, layout.types))
        if n in positions
    }
    extras = (
        {position: name for name, position in positions.items()}
        if layout.all_fields
        else {}
    )
    if layout.indexed and not layout.all_fields:
        extras = {
            i: header[i] for i in range(1, num_columns) if i not in declared.values()
        }
    fields, bad_records = parse_records(
        records, num_columns, [*declared.values(), *extras]
    )
    columns = dict(zip(declared, fields, strict=False))
    count = len(fields[0])
    if layout.has_extras:
        columns["extras"] = _build_extras(
            list(extras.values()), fields[len(declared) :], count
        )
    if layout.all_fields:
        record_numbers = record_offset + 1 + np.arange(count + len(bad_records))
        columns["_record"] = np.delete(
            record_numbers, [number - 1 for number, _ in bad_records]
        )
    yield ROW, columns

    for start in range(0, len(bad_records), _BAD_RECORDS_PER_BATCH):
        batch = bad_records[start : start + _BAD_RECORDS_PER_BATCH]
        parsed_rows = [parse_fields(text.encode()) for _, text in batch]
        reasons = [
            f"{len(row)} fields where the header has {num_columns}"
            for row in parsed_rows
        ]
        record_numbers = [record_offset + number for number, _ in batch]
        yield BAD_RECORD, {
            "_reason": reasons,
            "_record": record_numbers,
            "_fields": parsed_rows,
        }


def _build_extras(names: list[str], columns: list[pa.Array], count: int) -> pa.Array:
    """Build ``(name, value)`` structs for the non-null fields of each of ``count`` records."""
    values = pa.concat_arrays([pa.array([], pa.string()), *columns])
    is_null = pc.is_in(values, pa.array(NULL_MARKERS)).to_numpy(zero_copy_only=False)
    row_idx, col_idx = np.nonzero(~is_null.reshape(len(names), count).T)
    pairs = [
        pa.array(names, pa.string()).take(col_idx),
        values.take(col_idx * count + row_idx),
    ]
    offsets = row_idx.searchsorted(np.arange(count + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(pairs, ["name", "value"])
    )
