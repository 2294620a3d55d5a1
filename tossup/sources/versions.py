"""Versioned output folders with atomic commits.

Every write goes to a new numbered subfolder. The pointer file ``_CURRENT`` lists the subfolders
that make up the result, one per line, and is the only commit marker. It is replaced atomically, so
an interrupted job has no visible effect. Data is never overwritten or deleted, so concurrent reads
are safe. Each folder supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from tossup.sources.folders import (
    qualified_path,
    glob_paths,
    read_metadata_file,
    replace_note,
)

POINTER_FILE = "_CURRENT"
# A version with this label replaces all earlier ones; any other label is incremental.
FULL_SNAPSHOT_LABEL = "whole"

_COMPACTED_PREFIX = "merged-"


class Version(NamedTuple):
    """A committed write, stored in a subfolder named ``<number>_<attempt>_<label>``."""

    number: int
    label: str
    path: str

    @property
    def tier(self) -> int:
        """The number of times this version's rows have been compacted."""
        return (
            int(self.label.removeprefix(_COMPACTED_PREFIX))
            if self.label.startswith(_COMPACTED_PREFIX)
            else 0
        )


def live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the versions in the pointer file, oldest first, without listing the folder."""
    folder = qualified_path(spark, folder)
    names = read_metadata_file(spark, f"{folder}/{POINTER_FILE}").split()
    parsed_names = [(name, *name.split("_", 2)) for name in names]
    return [
        Version(int(number), label, f"{folder}/{name}")
        for name, number, _, label in parsed_names
    ]


def obsolete_paths(spark: SparkSession, folder: str) -> list[str]:
    """List superseded and orphaned subfolders, which can be deleted once they have no readers."""
    live_paths = [version.path for version in live_versions(spark, folder)]
    all_paths = glob_paths(spark, f"{folder}/{'[0-9]' * 8}_*")
    return [
        path
        for path in all_paths
        if live_paths and path < live_paths[-1] and path not in live_paths
    ]


def current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of a folder's latest committed version."""
    versions = live_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been written completely to {folder}")
    return versions[-1].path


@contextmanager
def new_version(
    spark: SparkSession,
    folder: str,
    label: str = FULL_SNAPSHOT_LABEL,
    replaces: Sequence[Version] = (),
) -> Iterator[str]:
    """Yield a new path to write to, and commit it as the latest version if the block succeeds."""
    versions = live_versions(spark, folder)
    number = versions[-1].number + 1 if versions else 1
    path = f"{folder}/{number:08d}_{uuid4().hex[:8]}_{label}"
    yield path
    retained_paths = [
        version.path
        for version in versions
        if label != FULL_SNAPSHOT_LABEL and version not in replaces
    ]
    pointer_text = "".join(
        f"{live_path.rsplit('/', 1)[1]}\n" for live_path in [*retained_paths, path]
    )
    replace_note(spark, f"{folder}/{POINTER_FILE}", pointer_text)


def compact(
    spark: SparkSession,
    folder: str,
    limit: int,
    merge: Callable[[list[Version], str], None],
) -> None:
    """Compact the latest versions with ``merge`` while more than ``limit`` of them share a tier.

    This keeps read and write amplification logarithmic in the number of writes.
    """
    while versions := live_versions(spark, folder):
        tier_versions = [
            *takewhile(
                lambda version: version.tier == versions[-1].tier, reversed(versions)
            )
        ][::-1]
        if len(tier_versions) <= limit:
            return
        with new_version(
            spark, folder, f"{_COMPACTED_PREFIX}{versions[-1].tier + 1}", tier_versions
        ) as path:
            merge(tier_versions, path)
