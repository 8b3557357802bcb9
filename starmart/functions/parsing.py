"""Strict parsing of untrusted text. Invalid input yields null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from starmart.model.schema import Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures everything before the next number outside a JSON string; group 2 is the number.
_NEXT_UNQUOTED_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
_HAS_UNQUOTED_NUMBER = r'"\s*+:\s*+[0-9-]'

_TYPE_PATTERNS = {
    IntegerType: r"\A-?[0-9]+\z",
    LongType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(\.[0-9]+)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_json_members(document: Column) -> Column:
    """Generate one row per document with its member ``names`` and ``texts``, in reverse order.

    Both are null unless the document is exactly one JSON object. ``from_json`` ignores trailing
    content, so the document is wrapped in an array and followed by a sentinel holding its hash.
    The sentinel is the second element only if there is no trailing content. Filters are not pushed
    down into a generator, so the document is parsed once however often its members are referenced.
    """
    checksum = xxhash64(document).cast("string")
    wrapped_json = concat(lit("["), document, lit(',{"seal":"'), checksum, lit('"}]'))

    def extract_members(items: Column) -> Column:
        members = get(items, 0)
        is_valid = (
            (size(items) == 2)
            & members.isNotNull()
            & (get(items, 1)["seal"] == checksum)
        )
        keys = reverse(map_keys(members))
        values = reverse(_extract_exact_values(document, members))
        return when(is_valid, struct(keys.alias("names"), values.alias("texts")))

    parsed = from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return inline(transform(array(parsed), extract_members))


def parse_field(raw: Column, field: Field) -> Column:
    """Cast text to the field's type without trimming it, returning null if it is invalid.

    Decimals are rounded to the field's scale, half away from zero.
    """
    if isinstance(field.type, StringType):
        return (
            when(octet_length(raw) <= field.max_bytes, raw) if field.max_bytes else raw
        )
    return when(raw.rlike(_TYPE_PATTERNS[type(field.type)]), raw.try_cast(field.type))


def misfit_reason(raw: Column, field: Field) -> Column:
    """Return why ``parse_field`` rejected the text: ``too_long``, ``malformed`` or ``overflow``."""
    if isinstance(field.type, StringType):
        return lit("too_long")
    if isinstance(field.type, DateType):
        return lit("malformed")
    return when(raw.rlike(_TYPE_PATTERNS[type(field.type)]), "overflow").otherwise(
        "malformed"
    )


def _extract_exact_values(document: Column, members: Column) -> Column:
    """Return a parsed object's values as strings, preserving numbers exactly as written.

    The JSON reader converts fractional numbers to doubles, which can lose precision. The few
    documents that contain unquoted numbers are therefore parsed again with the numbers quoted.
    """
    quoted_json = regexp_replace(document, _NEXT_UNQUOTED_NUMBER, '$1"$2"')
    exact_values = zip_with(
        map_values(members),
        map_values(from_json(quoted_json, "map<string,string>")),
        lambda parsed, verbatim: when(parsed.rlike(r"\A[\[{]"), parsed).otherwise(
            verbatim
        ),
    )
    return when(document.rlike(_HAS_UNQUOTED_NUMBER), exact_values).otherwise(
        map_values(members)
    )
