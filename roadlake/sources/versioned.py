"""A partitioned, copy-on-write Parquet table with atomic commits and time travel.

Each commit rewrites the affected partitions in full to a new folder, then writes a manifest recording which
folder holds each partition of the new version. Reads are therefore partition-pruned scans with no join. Files
are immutable, so readers see consistent snapshots and a failed write leaves only harmless orphan files.
Concurrent writes are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    collect_set,
    conv,
    getbit,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
)

from roadlake.functions.json_text import json_with_nulls
from roadlake.functions.text import text_array
from roadlake.operators.frames import empty_frame, union_by_name
from roadlake.operators.joins import Lookup
from roadlake.session import with_session_defaults
from roadlake.sources import files
from roadlake.sources.zones import read_partitioned, write_partitioned
from roadlake.workspace import materialize

# A stored row is identified by its file, its 32,768-row bitmap bucket in that file, and its bit position in the bucket.
_STRETCH = ("_file", "_stretch")
_PLACE = "_place"
_MARKS = "_marks"
# Use a shuffled hash join when the incoming partitions are small enough, to avoid sorting the table's keys.
_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def _with_position(stored: DataFrame) -> DataFrame:
    row_number = F.col("_metadata.row_index") + 1
    position = (
        F.col("_metadata.file_path"),
        bitmap_bucket_number(row_number),
        bitmap_bit_position(row_number),
    )
    return stored.select(
        *stored.columns,
        *[col.alias(name) for col, name in zip(position, (*_STRETCH, _PLACE))],
    )


def _bitmap_to_words(bitmap: Column) -> Column:
    """Convert a bitmap to 64-bit words, which can be read in place. A binary value would be copied for every row."""
    starts = sequence(lit(1), length(bitmap), lit(8))
    return transform(
        starts,
        lambda start: conv(F.hex(substr(bitmap, start, lit(8))), 16, -10).cast("long"),
    )


def _is_row_bit_set() -> Column:
    """Check whether the row's bit is set in its bucket's bitmap, if there is one. Words are big-endian."""
    bit_pos = F.col(_PLACE).cast("int")
    return getbit(
        F.col(_MARKS)[shiftright(bit_pos, 6)], (bit_pos % 64).bitwiseXOR(56)
    ).eqNullSafe(1)


class VersionedTable:
    """A versioned table stored under ``root``. Versions start at 0, and each write returns the version it commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        types: Mapping[str, str],
        key: str,
        partition_by: Sequence[str],
    ):
        self._spark = spark
        self._root = root
        self._types = types
        self._key, self._partition_by = key, partition_by
        self._listed: dict[str, DataFrame] = {}

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        names = files.list_names(self._spark, f"{self._root}/versions")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        scans = self._parts(version)
        return union_by_name(scans) if scans else empty_frame(self._spark, self._types)

    def replace_all(self, df: DataFrame) -> int:
        """Overwrite the entire table with ``df``."""
        return self._commit(df, is_replaced=lambda partition: True)

    def upsert(self, df: DataFrame) -> int:
        """Insert the rows of ``df``, replacing existing rows with the same key in any partition.

        Only the stored keys are joined with the incoming rows. Matches are recorded by position in deletion
        bitmaps, so unchanged rows are shuffled only once, for the write.
        """
        df = materialize(
            with_session_defaults(df.select(*self._types), _HASH_JOIN_SETTINGS)
        )
        scans = self._parts()
        if not scans:
            return self.replace_all(df)
        current = union_by_name(map(_with_position, scans))
        partition_by = self._partition_by
        matched = with_session_defaults(
            current.join(df, self._key, "left_semi"), _HASH_JOIN_SETTINGS
        )
        bitmaps = Lookup.of(
            matched.groupBy(*partition_by, *_STRETCH).agg(
                bitmap_construct_agg(_PLACE).alias(_MARKS)
            )
        )
        affected = (
            df.select(*partition_by)
            .union(bitmaps.table.select(*partition_by))
            .distinct()
        )
        affected_partitions = {
            partition for (partition,) in affected.select(self._partition()).collect()
        }
        bitmap_words = bitmaps.select(
            *_STRETCH, _bitmap_to_words(F.col(_MARKS)).alias(_MARKS)
        )
        with_bitmaps = bitmap_words.attach(
            current.where(self._lies_in(affected_partitions)), _STRETCH
        )
        unchanged = with_bitmaps.where(~_is_row_bit_set()).select(*self._types)
        return self._commit(
            unchanged.unionByName(df), is_replaced=affected_partitions.__contains__
        )

    def replace_partitions(self, df: DataFrame, column: str, values: Iterable) -> int:
        """Overwrite the partitions where ``column`` is in ``values`` with the matching rows of ``df``."""
        values = list(values)
        matching_df = df.where(F.col(column).isin(values))
        return self._commit(
            matching_df,
            is_replaced=lambda partition: json.loads(partition)[column] in values,
        )

    def _partition(self) -> Column:
        """Return a row's partition values as the JSON string used in manifests."""
        return json_with_nulls(struct(*self._partition_by))

    def _lies_in(self, partitions: Iterable[str]) -> Column:
        return array_contains(text_array(sorted(partitions)), self._partition())

    def _manifest(self, version: int) -> dict[str, list[str]]:
        return (
            files.read_json(self._spark, f"{self._root}/versions/{version}.json")
            if version >= 0
            else {}
        )

    def _parts(self, version: int | None = None) -> list[DataFrame]:
        """Return one scan per data folder of the given version, defaulting to the latest."""
        manifest = self._manifest(
            max(self.versions(), default=-1) if version is None else version
        )
        return [
            self._stored(folder).where(self._lies_in(partitions))
            for folder, partitions in manifest.items()
        ]

    def _stored(self, folder: str) -> DataFrame:
        if folder not in self._listed:
            self._listed[folder] = read_partitioned(
                self._spark, f"{self._root}/{folder}", self._types
            )
        return self._listed[folder]

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` to a data folder and return the partitions written."""
        observation = Observation()
        partition_values = collect_set(struct(*self._partition_by))
        partitions = transform(partition_values, json_with_nulls).alias("partitions")
        path = f"{self._root}/{folder}"
        df = df.select(*self._types)
        write_partitioned(
            df,
            path,
            self._partition_by,
            widen=lambda ordered: ordered.observe(observation, partitions),
        )
        return sorted(observation.get["partitions"])

    def _commit(self, df: DataFrame, is_replaced: Callable[[str], bool]) -> int:
        version = max(self.versions(), default=-1) + 1
        manifest = {
            folder: [
                partition for partition in partitions if not is_replaced(partition)
            ]
            for folder, partitions in self._manifest(version - 1).items()
        }
        folder = f"data/{version}-{uuid4().hex}"
        manifest[folder] = self._write(df, folder)
        active_entries = {
            folder: partitions for folder, partitions in manifest.items() if partitions
        }
        files.create_json(
            self._spark, f"{self._root}/versions/{version}.json", active_entries
        )
        return version
