"""The curated table, which holds the current record for each accident and is updated by atomic, versioned loads."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators.merge import (
    CURATED_TYPES,
    to_curated_schema,
    curated_reports,
    build_upsert_rows,
)
from roadlake.schema import PARTITION_COLUMNS
from roadlake.sources.versioned import VersionedTable


class CuratedTable(VersionedTable):
    """The curated table stored at ``root``. Each load returns the version number it committed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = PARTITION_COLUMNS,
    ):
        super().__init__(spark, root, CURATED_TYPES, "num_acc", partition_by)

    def load_accidents(self, accidents_df: DataFrame) -> int:
        """Overwrite the entire table with the cleaned accidents."""
        return self.replace_all(to_curated_schema(accidents_df, "kept"))

    def merge_messages(self, messages_df: DataFrame) -> int:
        """Upsert each accident from its latest message. Idempotent: replaying the same messages writes nothing."""
        return self.upsert(build_upsert_rows(self.read(), curated_reports(messages_df)))

    def replace_years(self, typed_df: DataFrame, years: Iterable[int]) -> int:
        """Overwrite the partitions for the given years with the matching rows of ``typed_df``."""
        return self.replace_partitions(
            to_curated_schema(typed_df, "reissued"), "an", years
        )
