"""Strict, typed parsing of JSON documents that may be malformed or very large.

``from_json`` has no size limit, but coerces values of any type to strings. Prefixing each JSON string with a marker
before parsing distinguishes real strings from other types, so a *value* in this module is either a marked string or
the marked JSON text of another type.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    concat,
    forall,
    from_json,
    instr,
    lit,
    map_entries,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from shelfsift.functions.binding import let

_STRING_MARKER = "s"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def _mark_strings(json_text: Column) -> Column:
    return regexp_replace(json_text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')


def _parse_as(marked_json: Column, data_type: str) -> Column:
    """Parse exactly one JSON value as the given Spark type, returning null if it is invalid or of another type.

    Spark stops after the first value, so the input is wrapped in an envelope to verify that it was fully consumed.
    The envelope's keys have no marker, so the input cannot spoof them.
    """
    envelope = concat(lit('{"pair": ['), marked_json, lit(', null], "ended": true}'))
    parsed = from_json(
        envelope,
        f"pair array<{data_type}>, ended boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda row: when(
            row["ended"] & row["fault"].isNull() & (size(row["pair"]) == 2),
            row["pair"][0],
        ),
    )


def parse_json_object(json_text: Column) -> Column:
    """Parse a JSON object into its members. Return null for non-object, invalid, truncated or trailing content."""
    return map_entries(_parse_as(_mark_strings(json_text), "map<string,string>"))


def has_member(members: Column, name: str) -> Column:
    """Check whether an object has the named member, even if its value is null."""
    return array_contains(members["key"], _STRING_MARKER + name)


def get_member(members: Column, name: str) -> Column:
    """Return the named member's value, using the last occurrence of a duplicate key."""
    return try_element_at(
        F.filter(members, lambda entry: entry["key"] == _STRING_MARKER + name), lit(-1)
    )["value"]


def as_text(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_number(value: Column) -> Column:
    """Return the value if it is a number, otherwise null."""
    return value.try_cast("double")


def as_int(value: Column) -> Column:
    """Return the value if it is a 32-bit integer, otherwise null."""
    return value.try_cast("int")


def is_true(value: Column) -> Column:
    """Check whether the value is ``true``."""
    return value.eqNullSafe("true")


def as_list(value: Column) -> Column:
    """Return the value's elements if it is an array, otherwise null."""
    return when(value.startswith("["), _parse_as(value, "array<string>"))


def as_texts(value: Column) -> Column:
    """Return the value if it is an array containing only strings and nulls, otherwise null."""

    def to_string_array(items: Column) -> Column:
        return when(
            forall(items, lambda item: item.isNull() | item.startswith(_STRING_MARKER)),
            transform(items, as_text),
        )

    return let(as_list(value), to_string_array)


def as_object(value: Column) -> Column:
    """Return the value's JSON text without string markers if it is an object, otherwise ``{}``."""
    return when(
        value.startswith("{"),
        regexp_replace(value, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'),
    ).otherwise("{}")


def is_compact_list(json_text: Column, name: str) -> Column:
    """Check for a whitespace-free JSON object with integer members followed by a hex string array called ``name``."""
    list_key = f'"{re.escape(name)}"'
    hex_string = '"[0123456789abcdef]++"'
    int_member = f'(?!{list_key})"[a-z_]{{1,64}}":(?:0|-?[1-9][0-9]{{0,18}}),'
    return json_text.rlike(
        rf"\A\{{(?:{int_member})*+{list_key}:\[{hex_string}(?:,{hex_string})*+\]\}}\z"
    )


def extract_string_list(json_text: Column, name: str) -> Column:
    """Extract the strings and integers from a JSON array at the top level or under ``name``; null if there is none.

    Documents that match ``is_compact_list``, such as saved states, take a fast path that only splits on commas.
    """
    items = btrim(substr(json_text, instr(json_text, "[")), lit('["]}'))
    return when(is_compact_list(json_text, name), split(items, '","')).otherwise(
        _parse_list(json_text, name)
    )


def _parse_list(json_text: Column, name: str) -> Column:
    values = when(
        json_text.rlike(r"^\s*\["), _parse_as(_mark_strings(json_text), "array<string>")
    ).otherwise(
        _parse_as(
            _mark_strings(json_text), f"struct<{_STRING_MARKER}{name}: array<string>>"
        )[_STRING_MARKER + name]
    )
    valid_values = F.filter(
        values,
        lambda value: value.startswith(_STRING_MARKER) | value.rlike(r"^-?[0-9]+\z"),
    )
    return transform(
        valid_values,
        lambda value: regexp_replace(value, f"^(?:{_STRING_MARKER}|-(?=0))", ""),
    )
