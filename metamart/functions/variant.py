"""Lenient access to JSON documents stored as VARIANT values.

Documents come from many producers, so any field may be missing, null or of an unexpected type. Instead of failing the
job, these helpers read such a field as null, and a collection of the wrong shape as empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    map_entries,
    octet_length,
    parse_json,
    raise_error,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from metamart.functions.collections import keys, array_or_empty

# The cheapest cast when only an object's keys are needed: nested values become null without being traversed.
KEYS_ONLY_SCHEMA = "map<string,boolean>"

# Smaller documents cannot exceed Spark's size limits for a VARIANT or for a string inside one.
_LARGE_DOCUMENT_BYTES = 16 << 20
# Upper bound on the size of a section's key and its metadata in a VARIANT object.
_KEY_BYTES = 64
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_rest",
}


def parse_object(
    body: Column, sections: Sequence[str] = (), document_name: Column | None = None
) -> Column:
    """Parse a string as a VARIANT, returning null unless it is exactly one JSON object.

    Spark stops reading after the first JSON value and would accept ``{...} junk``. To detect trailing content, a
    sentinel key is inserted before the last closing brace: the input is a single object if and only if that key appears
    at the top level. The sentinel is the hash of the input, so it cannot already occur in it.

    If Spark's VARIANT parser rejects a valid object, as it does for very long strings, only the top-level ``sections``
    are extracted with a streaming parser. If those are also too large, the job fails and reports ``document_name``.
    """
    sentinel = F.hex(xxhash64(body))
    suffix = substring_index(body, "}", -1)
    prefix = substring(
        body.cast("binary"), 1, octet_length(body) - octet_length(suffix) - 1
    ).cast("string")
    fallback = when(prefix.rlike(r"\A[ \t\r\n]*\{[ \t\r\n]*\z"), parse_json(lit("{}")))
    if sections:
        fallback = fallback.otherwise(
            _parse_sections_streaming(body, sentinel, sections, document_name)
        )

    def validate_or_fall_back(document: Column) -> Column:
        has_sentinel = try_variant_get(document, concat(lit("$."), sentinel), "boolean")
        return when(document.isNull(), fallback).when(has_sentinel, document)

    parsed = try_parse_json(concat(prefix, lit(',"'), sentinel, lit('":true}')))
    return when(
        suffix.rlike(r"\A[ \t\r\n]*\z"),
        transform(array(parsed), validate_or_fall_back)[0],
    )


def get(value: Column | str, path: str = "", as_type: str = "string") -> Column:
    """Extract the value at a dotted path as ``as_type``. Non-string values read as strings are serialized to JSON."""
    return try_variant_get(value, f"$.{path}" if path else "$", as_type)


def exact_text(value: Column) -> Column:
    """Cast the value to a string, keeping ``3.0`` distinct from ``3`` where Spark would drop the fractional part."""
    text = get(value)
    lost_fraction = schema_of_variant(value).startswith("DECIMAL") & text.rlike(
        r"\A-?[0-9]{1,18}\z"
    )
    return when(lost_fraction, concat(text, lit(".0"))).otherwise(text)


def kind(value: Column | str, path: str = "") -> Column:
    """Return the JSON type at a path: 'object', 'array', 'string', 'number' or 'boolean'; null if missing or null."""
    scalar_type = schema_of_variant(get(value, path, "variant"))
    return (
        when(isnotnull(get(value, path, KEYS_ONLY_SCHEMA)), "object")
        .when(isnotnull(get(value, path, "array<array<boolean>>")), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type != "VOID", "number")
    )


def key_count(value: Column | str, path: str = "") -> Column:
    """Count the keys of the object at a path, returning 0 if it is not an object."""
    return size(keys(get(value, path, KEYS_ONLY_SCHEMA))).cast("long")


@dataclass(frozen=True)
class Field:
    """A column to extract from a JSON object: its path, its target type and a post-processing function."""

    path: str
    as_type: str = "string"
    finish: Callable[[Column], Column] = lambda value: value

    @property
    def top_key(self) -> str:
        return self.path.partition(".")[0]

    @property
    def subpath(self) -> str:
        return self.path.partition(".")[2]


def raw_json_field(path: str) -> Field:
    """Define a field read as a compact JSON string: null if missing, the string ``null`` if explicitly null."""
    return Field(path, "variant", to_json)


class Record:
    """The schema of the columns to extract from one kind of JSON object.

    Casting a collection to structs with only the required keys skips the rest of each object, whereas exploding it to
    VARIANT values copies each object in full. Catalyst cannot prune columns inside a cast, so callers should select
    the ones they need with ``only``.
    """

    def __init__(self, **fields: Field):
        self._fields = fields
        key_counts = Counter(field.top_key for field in fields.values())
        self._key_types = {
            field.top_key: (
                "variant"
                if field.subpath or key_counts[field.top_key] > 1
                else field.as_type
            )
            for field in fields.values()
        }

    def only(self, *names: str, **extra_fields: Field) -> Record:
        """Return a record with only the named columns, plus any ``extra_fields``."""
        return Record(**{name: self._fields[name] for name in names}, **extra_fields)

    @property
    def map_type(self) -> str:
        """The DDL type for casting a JSON object whose values are these records."""
        return f"map<string,{self._struct_type}>"

    @property
    def array_type(self) -> str:
        """The DDL type for casting a JSON array of these records."""
        return f"array<{self._struct_type}>"

    @property
    def _struct_type(self) -> str:
        return (
            "struct<"
            + ",".join(f"`{key}`:{as_type}" for key, as_type in self._key_types.items())
            + " >"
        )

    def columns(self, item: Column) -> list[Column]:
        """Extract the record's columns from one item of a collection cast to ``map_type`` or ``array_type``."""
        return [
            field.finish(self._read(item, field)).alias(name)
            for name, field in self._fields.items()
        ]

    def structs(self, mapping: Column, key_name: str) -> Column:
        """Convert a map cast to ``map_type`` to an array of structs, each with an entry's key and columns."""
        return transform(
            array_or_empty(map_entries(mapping)),
            lambda entry: struct(
                entry["key"].alias(key_name), *self.columns(entry["value"])
            ),
        )

    def by_key(self, mapping: Column) -> Column:
        """Convert each map value to a struct of the record's columns. The struct is non-null even for non-objects."""
        return transform_values(mapping, lambda _, item: struct(*self.columns(item)))

    def _read(self, item: Column, field: Field) -> Column:
        value = item[field.top_key]
        already_cast = (
            not field.subpath and self._key_types[field.top_key] == field.as_type
        )
        return value if already_cast else get(value, field.subpath, field.as_type)


def _parse_sections_streaming(
    body: Column, sentinel: Column, sections: Sequence[str], document_name: Column
) -> Column:
    """Extract the top-level ``sections`` into a VARIANT using the streaming JSON parser.

    A first pass only validates the document, by parsing it as an array element followed by one holding the sentinel.
    """

    def to_checked_variant(parsed: Column) -> Column:
        size_error = raise_error(
            concat_ws(" ", lit("a valid document is too large to hold:"), document_name)
        )
        # to_variant_object has no try_ form, so try_cast an array of the same values and keys, which is no smaller.
        size_probe = [parsed[key] for key in sections] + [
            lit(key.ljust(_KEY_BYTES)).cast("variant") for key in sections
        ]
        is_convertible = (
            parsed["_rest"].isNull()
            & array(*size_probe).try_cast("variant").isNotNull()
        )
        variant = when(is_convertible, to_variant_object(parsed.dropFields("_rest")))
        return variant.when(octet_length(body) >= _LARGE_DOCUMENT_BYTES, size_error)

    wrapped_json = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    is_valid = (
        F.get(
            from_json(wrapped_json, "array<struct<seal:string>>", _STRICT_JSON_OPTIONS),
            1,
        )["seal"]
        == sentinel
    )
    parsed_sections = from_json(
        body,
        ", ".join([*(f"{key} variant" for key in sections), "_rest string"]),
        _STRICT_JSON_OPTIONS,
    )
    return when(is_valid, transform(array(parsed_sections), to_checked_variant)[0])
