"""Parquet tables with atomic appends and upserts.

Each commit writes only its own rows. It may carry a ``batch`` number, and is skipped if that
matches the previous commit's, so a replayed micro-batch is applied exactly once. More than
``compact_after`` commits are compacted into one, which bounds read amplification.

Set ``part`` with one of the functions below to partition a table by day, key range or hash bucket.
Key lookups then prune the partitions that cannot contain the keys. Data written with a different
``part`` is scanned in full until it is next compacted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tossup.operators.groups import latest_rows
from tossup.operators.joins import semi_join, anti_join
from tossup.operators.reshape import union_by_name
from tossup.sources.folders import read_metadata_file, replace_note
from tossup.sources.versions import Version, compact, live_versions, new_version

_SCHEMA_FILE = "_SCHEMA"
_PARTITIONS_FILE = "_PARTS"
_ALL_PARTITIONS_FILTER = "true"


def partition_by_day(time_col: str) -> Column:
    """Partition by the day of a date or timestamp column."""
    return F.unix_date(F.col(time_col).cast("date"))


def partition_by_range(
    id_col: str, width: int = 1 << 20, num_partitions: int = 1024
) -> Column:
    """Partition by ranges of a roughly increasing id, wrapping around after ``num_partitions``."""
    return F.pmod(F.expr(f"{id_col} DIV {width}"), F.lit(num_partitions))


def partition_by_hash(key: str, num_partitions: int = 16) -> Column:
    """Partition by key hash, for tables that hold each key's current state without history."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = 8,
        part: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._compact_after = compact_after
        self._part = None if part is None else F.zeroifnull(part).cast("int")
        self._opened: dict[Version, DataFrame] = {}

    def exists(self) -> bool:
        """Whether anything has been stored yet."""
        return bool(self._versions())

    def _versions(self) -> list[Version]:
        return live_versions(self._spark, self._folder)

    def _add(self, df: DataFrame, batch: int | None) -> DataFrame:
        """Commit a new version unless the batch is a replay, and read back the latest version."""
        label = "change" if batch is None else f"batch-{batch}"
        versions = self._versions()
        if batch is None or not versions or versions[-1].label != label:
            compact(self._spark, self._folder, self._compact_after, self._merge)
            with new_version(self._spark, self._folder, label) as path:
                self._write(df, path)
        return self._scan(self._versions()[-1:])

    def _merge(self, versions: list[Version], path: str) -> None:
        self._write(self._combined(versions), path)
        self._opened.clear()

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions)

    def _write(self, df: DataFrame, path: str) -> None:
        if self._part is None:
            df.write.parquet(path)
        else:
            partitioned_df = df.withColumn("_part", self._part).hint(
                "rebalance", "_part"
            )
            partitioned_df.write.partitionBy("_part").parquet(path)
            replace_note(self._spark, f"{path}/{_PARTITIONS_FILE}", str(self._part))
        replace_note(
            self._spark, f"{path}/{_SCHEMA_FILE}", df.schema.toNullable().toDDL()
        )

    def _holding(self, keys_df: DataFrame | None) -> str:
        """Build a partition filter for the keys. Only the few distinct partition ids are collected."""
        if self._part is None or keys_df is None:
            return _ALL_PARTITIONS_FILTER
        partition_ids = keys_df.agg(F.collect_set(self._part)).first()[0]
        return f"_part IN ({', '.join(map(str, partition_ids)) or 'NULL'})"

    def _scan(
        self,
        versions: Sequence[Version],
        partition_filter: str = _ALL_PARTITIONS_FILTER,
    ) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self._folder}")
        return (
            union_by_name(map(self._open, versions))
            .filter(partition_filter)
            .drop("_part")
        )

    def _open(self, version: Version) -> DataFrame:
        """Return a version's DataFrame. Versions are immutable, so files are listed only once."""
        if version not in self._opened:
            schema = StructType.fromDDL(
                read_metadata_file(self._spark, f"{version.path}/{_SCHEMA_FILE}")
            )
            df = self._spark.read.schema(schema.add("_part", "integer")).parquet(
                version.path
            )
            stored_partition_expr = read_metadata_file(
                self._spark, f"{version.path}/{_PARTITIONS_FILE}"
            )
            if self._part is not None and stored_partition_expr != str(self._part):
                df = df.withColumn("_part", self._part)
            self._opened[version] = df
        return self._opened[version]


class AppendTable(_StoredTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append rows and read them back from storage."""
        return self._add(df, batch)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the partitions that the rows of ``near`` map to."""
        return self._scan(self._versions(), self._holding(near))

    def read_from(self, part: int) -> DataFrame:
        """Read the rows from partition ``part`` onward."""
        return self._scan(self._versions(), f"_part >= {part}")

    def earlier(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` that were written before the latest append."""
        *previous_versions, latest_version = self._versions()
        if not previous_versions:
            return self._scan([latest_version]).limit(0)
        return semi_join(self._scan(previous_versions, self._holding(keys_df)), keys_df)


class KeyedTable(_StoredTable):
    """A table in which an upsert replaces all rows of a key together.

    The partition expression ``part`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 8,
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, folder, compact_after, part)
        self._keys = list(keys)

    def upsert(
        self, df: DataFrame, withdraw: DataFrame | None = None, batch: int | None = None
    ) -> DataFrame:
        """Replace the stored rows of every key in ``df``, and read back the new rows.

        Keys in ``withdraw`` have their stored rows deleted even if ``df`` has no replacements.
        """
        dfs = [df.withColumn("_withdrawn", F.lit(False))]
        if withdraw is not None:
            dfs.append(withdraw.select(*self._keys, F.lit(True).alias("_withdrawn")))
        change_id = max((version.number for version in self._versions()), default=0) + 1
        return _drop_tombstones(
            self._add(union_by_name(dfs).withColumn("_change", F.lit(change_id)), batch)
        )

    def read(
        self, only: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows for each key.

        ``only`` filters by a semi join on its columns, which must be keys that determine the
        partition. ``near`` restricts the read to the partitions that its rows map to.
        """
        partition_filter = self._holding(only if near is None else near)
        return _drop_tombstones(
            self._combined(self._versions(), partition_filter, only)
        )

    def read_from(self, part: int) -> DataFrame:
        """Read the latest rows for each key, from partition ``part`` onward."""
        return _drop_tombstones(self._combined(self._versions(), f"_part >= {part}"))

    def _combined(
        self,
        versions: Sequence[Version],
        partition_filter: str = _ALL_PARTITIONS_FILTER,
        only: DataFrame | None = None,
    ) -> DataFrame:
        def scan(selected_versions: Sequence[Version]) -> DataFrame:
            df = self._scan(selected_versions, partition_filter)
            return df if only is None else semi_join(df, only)

        # The oldest version holds most of the data, so it is only filtered, never ranked.
        df = scan(versions[:1])
        if len(versions) > 1:
            changes_df = scan(versions[1:])
            df = anti_join(df, changes_df.select(*self._keys))
            if len(versions) > 2:
                changes_df = latest_rows(
                    changes_df, self._keys, ["_change"], few_ties=True
                )
            df = df.unionByName(changes_df)
        # A tombstone must be retained as long as an older version may contain its key.
        return df.filter("NOT _withdrawn") if versions[0] == self._versions()[0] else df


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _withdrawn").drop("_change", "_withdrawn")
