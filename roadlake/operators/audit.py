"""Data quality audits for topic delivery and the raw zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnan,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from roadlake.functions.geo import is_valid_point
from roadlake.functions.text import digest, is_missing_marker
from roadlake.operators.joins import Lookup
from roadlake.operators.messages import (
    get_latest_reports,
    mark_readable,
    decode_typed_messages,
)
from roadlake.operators.records import is_missing_field, restore_types, typed_field
from roadlake.schema import FIELD_TYPES, FIELDS, MESSAGE_ORDER

# Number of consecutive offsets one task sorts when detecting late messages.
OFFSETS_PER_BLOCK = 1 << 17


def _with_lateness(messages: DataFrame, offsets_per_block: int) -> DataFrame:
    """Add ``late_us``: how far the send time lags the latest one at a lower offset in the partition, or 0.

    Each topic partition is split into offset blocks, each joined with the maximum send time of preceding blocks.
    """
    keys = ["topic_partition", "block"]
    send_times = messages.select(
        "topic_partition",
        "msg_offset",
        (col("msg_offset") - pmod("msg_offset", lit(offsets_per_block))).alias("block"),
        unix_micros("sent_at").alias("sent_us"),
    )
    earlier_blocks = (
        Window.partitionBy("topic_partition")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max = send_times.groupBy(*keys).agg(F.max("sent_us").alias("sent_us"))
    preceding_max = Lookup.of(
        block_max.select(
            *keys, F.max("sent_us").over(earlier_blocks).alias("carried_us")
        )
    )
    running_max = greatest(
        "carried_us",
        F.max("sent_us").over(Window.partitionBy(*keys).orderBy("msg_offset")),
    )
    return preceding_max.attach(send_times, keys).withColumn(
        "late_us", running_max - col("sent_us")
    )


def audit_topic_delivery(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report each topic partition's offset range and its skipped, late, unreadable and duplicate message counts."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    offset_stats = (
        _with_lateness(messages, offsets_per_block)
        .groupBy("topic_partition")
        .agg(
            count("*").alias("n_messages"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset + 1 - count("*")).alias("n_skipped"),
            count_if(col("late_us") > 0).alias("n_late"),
            F.max("late_us").alias("max_late_us"),
        )
    )
    payload_counts = (
        mark_readable(messages)
        .groupBy(
            digest(col("payload")).alias("digest"), "topic_partition", "is_readable"
        )
        .agg(count("*").alias("n_copies"), F.min("sent_at").alias("sent_at"))
    )
    # Each payload has at most one row per topic partition here; the earliest row includes the original message.
    is_original = (
        row_number().over(Window.partitionBy("digest").orderBy(*MESSAGE_ORDER[:2])) == 1
    )
    n_duplicates = when(col("digest").isNull(), 0).otherwise(
        col("n_copies") - is_original.cast("int")
    )
    payload_stats = (
        payload_counts.withColumn("n_repeats", n_duplicates)
        .groupBy("topic_partition")
        .agg(
            F.sum(when(col("is_readable"), 0).otherwise(col("n_copies"))).alias(
                "n_unreadable"
            ),
            F.sum("n_repeats").alias("n_repeats"),
        )
    )
    return offset_stats.join(payload_stats, "topic_partition")


def audit_raw_files(raw_df: DataFrame) -> DataFrame:
    """Count each raw file's rows, accidents, rows in the wrong year folder, and rows by coordinate validity."""
    has_point = col("lat").isNotNull() & col("lon").isNotNull()
    checks = {
        "n_misfiled": ~col("an").eqNullSafe(col("folder_year")),
        "n_no_point": ~has_point,
        "n_valid_point": is_valid_point(),
        "n_out_of_range": has_point & ~is_valid_point(),
    }
    return (
        restore_types(raw_df)
        .groupBy("folder_year", "file_name")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("num_acc").alias("n_accidents"),
            *[count_if(check).alias(name) for name, check in checks.items()],
        )
    )


def null_profile_by_year(raw_df: DataFrame) -> DataFrame:
    """Count nulls, missing-value markers and invalid values per year and field of an all-string DataFrame."""

    def count_missing(name: str) -> Column:
        raw_value = col(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(raw_value.isNull()).alias("n_null"),
            count_if(is_missing_marker(raw_value)).alias("n_marker"),
            count_if(~is_missing_marker(raw_value) & is_missing_field(name)).alias(
                "n_junk"
            ),
        )

    by_year = raw_df.groupBy(typed_field("an").alias("year")).agg(
        array(*map(count_missing, FIELDS)).alias("fields")
    )
    missing_share = (col("n_null") + col("n_marker") + col("n_junk")) / col("n_rows")
    return by_year.select(col("year").alias("an"), inline("fields")).withColumn(
        "missing_share", missing_share
    )


def reconcile_topic_with_file(accidents: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare the latest message with the file record for each accident in either source, listing changed fields."""
    compared_fields = FIELDS[1:]

    def field_differs(name: str) -> Column:
        file_value = col(f"filed.{name}")
        if FIELD_TYPES[name] == "double":
            file_value = when(~isnan(file_value), file_value)
        return ~file_value.eqNullSafe(col(name))

    file_records = accidents.select("num_acc", struct(*compared_fields).alias("filed"))
    joined = file_records.join(
        get_latest_reports(decode_typed_messages(messages)), "num_acc", "full"
    )
    status = (
        when(col("n_messages").isNull(), "file_only")
        .when(col("filed").isNull(), "topic_only")
        .when(col("differences") == "", "same")
        .otherwise("changed")
    )
    return joined.withColumn(
        "differences",
        concat_ws(",", *[when(field_differs(name), name) for name in compared_fields]),
    ).select(
        "num_acc",
        status.alias("status"),
        coalesce("n_messages", lit(0)).alias("n_messages"),
        when(status == "changed", col("differences")).alias("changed_fields"),
    )


def audit_batch_log(entries: DataFrame) -> DataFrame:
    """Summarize a landing log per topic partition: totals, plus last offsets, rows and durations in batch order."""
    partitions = entries.groupBy("topic_partition").agg(
        F.sum("n_readable").alias("n_landed"),
        F.sum("n_unreadable").alias("n_set_aside"),
        F.max("last_offset").alias("last_offset"),
        sort_array(
            collect_list(struct("batch_id", "last_offset", "n_readable", "seconds"))
        ).alias("batches"),
    )
    fields = {
        "batch_last_offsets": "last_offset",
        "batch_rows": "n_readable",
        "batch_seconds": "seconds",
    }
    return partitions.withColumns(
        {name: col("batches")[field] for name, field in fields.items()}
    ).drop("batches")


def audit_coordinates_by_file(processed_df: DataFrame) -> DataFrame:
    """Report each processed file's partition, row count, and valid, missing and out-of-range coordinate counts."""
    counts = processed_df.groupBy(
        "an", "dep", col("_metadata.file_path").alias("file_name")
    ).agg(
        count("*").alias("n_rows"),
        count_if(is_valid_point()).alias("n_valid_point"),
        count_if(col("lat").isNull() | col("lon").isNull()).alias("n_no_point"),
    )
    return counts.withColumn(
        "n_out_of_range", col("n_rows") - col("n_valid_point") - col("n_no_point")
    )
