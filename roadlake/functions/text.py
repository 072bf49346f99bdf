"""Column expressions for codes and free text."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    from_json,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    sha2,
    split,
    substring_index,
    trim,
    unhex,
    when,
)

# Placeholders written for missing values by loaders that stringify every field.
MISSING_MARKERS = ("", "nan", "None")

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_missing_marker(text: Column) -> Column:
    """Return whether the text exactly matches a missing-value marker."""
    return text.isin(*MISSING_MARKERS)


def null_if_missing_marker(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing_marker(text), text)


def restore_code(text: Column) -> Column:
    """Like ``null_if_missing_marker``, but also strip ``.0`` from integers that were formatted as floats."""
    has_float_suffix = text.endswith(".0") & text.rlike(r"^-?[0-9]+\.0\z")
    return when(has_float_suffix, substring_index(text, ".", 1)).when(
        ~is_missing_marker(text), text
    )


def drop_float_suffix(text: Column) -> Column:
    """Strip a single trailing ``.0``."""
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to at least ``width``. Longer strings are not truncated; null becomes all zeros."""
    non_null_text = coalesce(text, lit(""))
    return lpad(non_null_text, greatest(length(non_null_text), lit(width)), "0")


def pad_code(text: Column, width: int = 4) -> Column:
    """Normalize a commune code for the raw zone: ``5.0`` becomes ``0005``, ``2A004`` is unchanged."""
    return zero_pad(drop_float_suffix(text), width)


def to_latin1_characters(text: Column) -> Column:
    """Replace every character outside Latin-1 with ``?``."""
    return regexp_replace(text, r"[^\x00-\xFF]", "?")


def matches_glob(text: Column, pattern: str) -> Column:
    """Return whether the text matches a glob pattern with ``*`` and ``?`` wildcards."""
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    )
    return text.like(pattern.translate(glob_to_like))


def _normalize_words(text: Column) -> Column:
    # Split before lowercasing, which can expand a letter into a letter plus a combining mark.
    return lower(trim(regexp_replace(text, _NON_WORD_PATTERN, " ")))


def words(text: Column) -> Column:
    """Tokenize into lowercase alphanumeric words, preserving order, duplicates and accents."""
    return array_remove(split(_normalize_words(text), " "), "")


def street_name(address: Column) -> Column:
    """Normalize an address and strip its leading house numbers. Return null if the result is empty."""
    return null_if_empty(
        regexp_replace(_normalize_words(address), r"^(?:\p{Nd}++(?: |\z))++", "")
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of long strings in shuffles and streaming state."""
    return unhex(sha2(text, 256))
