"""Overwrite handling for outputs that Spark tasks write in place on every run.

New data is written directly to the output path, where any reader can find it, if that path is empty or contains
only files this process wrote for the same output kind. The library never deletes anything else, so a mistyped
path cannot cause data loss. If the path has other content, data is written to ``<output>/edition-<n>`` instead,
and a marker file makes that edition current for the library's readers. Cleaning up superseded data is left to
the folder's owner.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum
from uuid import uuid4

from pyspark.sql import SparkSession

from roadlake.sources import files

log = logging.getLogger(__name__)

_EDITION = re.compile(r"/edition-([0-9]+)$")
_MARKER = "_edition.json"
_METADATA_ENTRIES = (_MARKER, "_SUCCESS", "_temporary")


class OutputKind(Enum):
    """Output kinds. Each value is a regex matching the entry names that kind writes to its folder."""

    TABLE = r"part-.*\.parquet"
    CSV = r"part-.*\.csv"
    BULK_BATCHES = r"part-.*\.txt|_counts\.json"
    RAW_ZONE = r"year=.*|_landing"
    PROCESSED_ZONE = r"an=.*"
    DASHBOARD = r"panel=.*"
    QUARANTINED_LINES = r"lines|counts"
    FILL_VALUES = r"departments|overall\.json"
    MODEL = r"model|encoding|classifier\.json|scores\.json"
    REPORT = r"report\.json"


# Entries written by this process: (folder, output kind) -> {entry name: fingerprint after the write}.
_owned_entries: dict[tuple[str, OutputKind], dict[str, tuple]] = {}


def _max_edition_number(spark: SparkSession, output: str, having: str = "") -> int:
    fs, pattern = files.locate(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", output) + f"/edition-*{having}"
    )
    paths = (
        status.getPath().toString().removesuffix(having)
        for status in fs.globStatus(pattern) or []
    )
    return max(
        (int(match[1]) for match in map(_EDITION.search, paths) if match), default=0
    )


def current_edition_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest committed edition, or the output path itself if there is none."""
    edition_number = _max_edition_number(spark, output, having=f"/{_MARKER}")
    return (
        f"{output.rstrip('/')}/edition-{edition_number}" if edition_number else output
    )


def edition_id(spark: SparkSession, output: str) -> str:
    """Return an ID that changes whenever the output is replaced."""
    marker_path = f"{current_edition_path(spark, output)}/{_MARKER}"
    return (
        files.read_json(spark, marker_path) if files.exists(spark, marker_path) else "0"
    )


def get_output_root(path: str) -> str:
    """Return the output root for a path from ``current_edition_path``."""
    return _EDITION.sub("", path)


def _unmodified_owned_entries(
    spark: SparkSession, folder: str, kind: OutputKind
) -> set[str]:
    """Return the folder entries that this process wrote and that have not been modified since."""
    recorded = _owned_entries.get((files.qualify_path(spark, folder), kind), {})
    return {
        name
        for name, current in files.fingerprints(spark, folder, recorded).items()
        if current == recorded[name]
    }


@contextmanager
def adding_to(spark: SparkSession, folder: str, kind: OutputKind) -> Iterator[None]:
    """Track entries added within the block as owned by this process, so ``new_edition`` may overwrite them."""
    unowned = files.list_entries(spark, folder) - _unmodified_owned_entries(
        spark, folder, kind
    )
    try:
        yield
    finally:
        added = files.list_entries(spark, folder) - unowned
        owned = {
            name
            for name in added
            if name in _METADATA_ENTRIES or re.fullmatch(kind.value, name)
        }
        _owned_entries[files.qualify_path(spark, folder), kind] = files.fingerprints(
            spark, folder, owned
        )


@contextmanager
def new_edition(
    spark: SparkSession, output: str, kind: OutputKind, is_also_input: bool = False
) -> Iterator[str]:
    """Yield an empty or nonexistent folder to append to, and commit it as the current edition on success."""
    existing = files.list_entries(spark, output)
    owned = set() if is_also_input else _unmodified_owned_entries(spark, output, kind)
    if existing == owned:
        for name in owned:
            files.remove(spark, f"{output}/{name}")
        with adding_to(spark, output, kind):
            yield output
            files.create_json(spark, f"{output}/{_MARKER}", uuid4().hex)
        return
    edition_path = (
        f"{output.rstrip('/')}/edition-{_max_edition_number(spark, output) + 1}"
    )
    yield edition_path
    files.create_json(spark, f"{edition_path}/{_MARKER}", uuid4().hex)
    log.warning(
        "%s holds earlier files, which stay; other tools must now read %s",
        output,
        edition_path,
    )
