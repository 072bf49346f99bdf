"""Column expressions that parse and serialize JSON objects more faithfully than ``from_json`` and ``to_json``.

``from_json`` ignores text after the first value and reformats numbers, so the accident number
``201900000001.0`` becomes ``2.01900000001E11``. ``to_json`` writes small coordinates in scientific notation.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    json_array_length,
    left,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from roadlake.functions.numbers import null_if_not_finite, to_plain_notation
from roadlake.schema import ddl

WHITE_SPACE = " \t\r\n"

_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_OPTIONAL_WHITE_SPACE = f"[{WHITE_SPACE}]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# A quote after a word character cannot be escaped or open a string, so when followed by a colon it ends a key.
_NUMBER_AFTER_KEY = (
    rf'"(?<=\w"){_OPTIONAL_WHITE_SPACE}:{_OPTIONAL_WHITE_SPACE}({_NUMBER})'
)
# Text that starts with a brace and ends at the first closing bracket has no nested values or trailing content.
_SINGLE_FLAT_OBJECT = (
    rf"^{_OPTIONAL_WHITE_SPACE}\x7B[^\x5D\x7D]*+\x7D{_OPTIONAL_WHITE_SPACE}\z"
)
# Nested numbers are parsed as strings prefixed with this noncharacter, which Unicode reserves for internal use.
_NUMBER_SENTINEL = "﷐"
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER})'
# A literal that needs no decoding: a string without escapes, a number or null.
_PLAIN_VALUE = rf'"[^"\\\x00-\x1F]*+"|{_NUMBER}|null'


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing JSON whitespace: spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _parse(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from the first JSON value in the text, or return null if it is not a well-formed object."""
    parsed = from_json(
        text,
        ddl(dict.fromkeys([*keys, _CORRUPT_RECORD_COLUMN], "string")),
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed, lambda values: when(values[_CORRUPT_RECORD_COLUMN].isNull(), values)
    )


def _fast_path_fields(text: Column, keys: Sequence[str]) -> Column:
    """Return ``json_fields`` for a single-line object of plain literals with each key once, in order; else null."""
    extra_member = rf'"(?!(?:{"|".join(keys)})")\w++": ?(?>{_PLAIN_VALUE})'
    members = ", ?".join(
        rf'(?:{extra_member}, ?)*+"{key}": ?({_PLAIN_VALUE})' for key in keys
    )
    # Any other text matches the second alternative, which leaves all capture groups empty.
    pattern = rf"(?s)\A(?:\x7B{members}(?:, ?{extra_member})*+\x7D\z|.*+)"
    lines = regexp_replace(
        text, pattern, "\n".join(f"${i + 1}" for i in range(len(keys)))
    )

    def to_struct(values: Column) -> Column:
        fields = [
            when(values[i] != "null", btrim(values[i], lit('"')))
            for i in range(len(keys))
        ]
        aliased = [field.alias(key) for field, key in zip(fields, keys)]
        return when(
            values[0] != "",
            struct(*aliased, lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN)),
        )

    return _evaluate_once(split(lines, "\n"), to_struct)


def json_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract top-level keys into a struct of strings. Return null unless the text is exactly one JSON object.

    Numbers keep their original formatting, even inside nested values, which are returned as compact JSON. Flat
    objects without escapes take a single-regex fast path; all other input falls back to the JSON parser.
    """
    parsed = _parsed_fields(text, keys)
    use_fast_path = keys and all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys)
    return coalesce(_fast_path_fields(text, keys), parsed) if use_fast_path else parsed


def _parsed_fields(text: Column, keys: Sequence[str]) -> Column:
    """Return ``json_fields`` for arbitrary input, using the JSON parser."""
    exact = _parse(
        regexp_replace(text, _NUMBER_AFTER_KEY, '":"$1"') if keys else text, keys
    )

    def count_values(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    def restore_nested(parsed: Column) -> Column:
        marked = parsed["marked"]
        unmarked = {
            key: regexp_replace(marked[key], f'"{_NUMBER_SENTINEL}([^"]*)"', "$1")
            for key in [*keys, _CORRUPT_RECORD_COLUMN]
        }
        values = [
            when(left(marked[key], lit(1)).isin(*"[{"), nested)
            .otherwise(parsed["exact"][key])
            .alias(key)
            for key, nested in unmarked.items()
        ]
        return when(marked.isNotNull() & parsed["exact"].isNotNull(), struct(*values))

    # The parser only reaches the appended suffix if there is no trailing content after the first value.
    is_single_object = (
        trim_white_space(text).startswith("{")
        & (count_values("]") == 1)
        & (count_values(",0]") == 2)
    )
    marked_text = (
        regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')
        if keys
        else text
    )
    parsed = struct(exact.alias("exact"), _parse(marked_text, keys).alias("marked"))
    return when(text.rlike(_SINGLE_FLAT_OBJECT), exact).when(
        is_single_object, _evaluate_once(parsed, restore_nested)
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object."""
    return json_fields(text, []).isNotNull()


def json_with_nulls(values: Column) -> Column:
    """Serialize a struct as single-line JSON, including null fields."""
    return to_json(values, {"ignoreNullFields": "false"})


def json_object(values: Mapping[str, Column], float_keys: Iterable[str] = ()) -> Column:
    """Build single-line JSON, preserving key order. Floats use plain notation; non-finite floats become null."""
    float_keys = set(float_keys)
    members = []
    for is_float, keys in groupby(values, key=float_keys.__contains__):
        if is_float:
            for key in keys:
                number = when(
                    null_if_not_finite(values[key]).isNotNull(),
                    to_plain_notation(values[key]),
                )
                members.append(concat(lit(f'"{key}":'), number.otherwise("null")))
        else:
            group_json = json_with_nulls(
                struct(*[values[key].alias(key) for key in keys])
            )
            members.append(substr(group_json, lit(2), length(group_json) - 2))
    return concat(lit("{"), concat_ws(",", *members), lit("}"))
