"""Column names and types of the accident record at each pipeline stage."""

from collections.abc import Iterable, Mapping

# The 16 accident fields in file order, with their data types after cleaning.
FIELD_TYPES = {
    "num_acc": "string",
    "an": "int",
    "mois": "int",
    "jour": "int",
    "hrmn": "string",
    "lum": "string",
    "agg": "string",
    "inter": "string",
    "atm": "string",
    "col": "string",
    "com": "string",
    "adr": "string",
    "gps": "string",
    "lat": "double",
    "lon": "double",
    "dep": "string",
}
FIELDS = tuple(FIELD_TYPES)

# Maps each field to its source name in CSV headers and JSON messages.
SOURCE_NAMES = {field: field for field in FIELDS} | {
    "num_acc": "Num_Acc",
    "inter": "int",
    "lon": "long",
}

# Columns shown first in reports, one-hot encoded categorical fields, and partition columns.
KEY_COLUMNS = (
    "num_acc",
    "an",
    "mois",
    "jour",
    "hrmn",
    "grav",
    "lat",
    "lon",
    "dep",
    "atm",
)
ONE_HOT_FIELDS = ("lum", "agg", "inter", "atm", "col")
ONE_HOT_COLUMNS = tuple(f"{field}_ohe" for field in ONE_HOT_FIELDS)
PARTITION_COLUMNS = ("an", "dep")

# The documented year range, and the severity scale from uninjured to fatal.
FIRST_YEAR, LAST_YEAR = 2005, 2020
UNINJURED, FATAL = 1, 4

RAW_TYPES = dict.fromkeys(FIELDS, "string")
CLEANED_TYPES = FIELD_TYPES | {"grav": "int"}
PROCESSED_TYPES = (
    FIELD_TYPES
    | {"year": "int", "hour": "int"}
    | dict.fromkeys(ONE_HOT_COLUMNS, "array<double>")
)
NARROW_COLUMNS = (
    "an",
    "dep",
    "lat",
    "lon",
    "gps",
    "adr",
    "com",
    "hrmn",
    "hour",
    *ONE_HOT_COLUMNS,
)

MESSAGE_TYPES = {
    "topic_partition": "int",
    "msg_offset": "bigint",
    "sent_at": "timestamp",
    "payload": "string",
}
MESSAGE_ID = ("topic_partition", "msg_offset")
# Sort key for messages about the same accident; the highest value is the latest.
MESSAGE_ORDER = ("sent_at", "topic_partition", "msg_offset")


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], operation: str
) -> None:
    """Fail fast with a ``ValueError`` listing any missing required columns."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(
            f"{operation} needs columns that the input lacks: {', '.join(missing)}"
        )
