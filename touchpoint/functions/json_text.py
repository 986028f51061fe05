"""Strict parsing of JSON objects whose values may be nested objects or JSON-encoded strings.

Objects are parsed as ``map<string,string>``. A nested object is returned as its JSON string, just
as if the client had string-encoded it, so both encodings are handled the same way.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

# The key is random so that input cannot close the envelope early and inject the rest of it.
_ENVELOPE_KEY = f"k{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = f"{_ENVELOPE_KEY} array<map<string,string>>, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_envelope(text: Column) -> Column:
    """Wrap ``text`` in an envelope object and parse it; ``unwrap_envelope`` extracts the result.

    Spark normally stops at the end of the first object and ignores whatever follows. Inside the
    envelope, trailing text causes a syntax error.
    """
    wrapped = concat(
        lit(f'{{"{_ENVELOPE_KEY}":['), text, lit(f',{{"{_ENVELOPE_KEY}":""}}]}}')
    )
    return from_json(
        when(text.contains("{"), wrapped), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
    )


def unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed map if the input was exactly one valid JSON object, otherwise null."""
    items = envelope[_ENVELOPE_KEY]
    return when(
        envelope["error"].isNull() & get(items, 1)[_ENVELOPE_KEY].isNotNull(),
        get(items, 0),
    )


def leaves(json_map: Column, depth: int, prefix: Column | None = None) -> Column:
    """Flatten a map up to ``depth`` levels into an array of (``path``, ``filled``) structs."""

    def flatten_entry(entry: Column) -> Column:
        path = (
            entry["key"] if prefix is None else concat(prefix, lit("/"), entry["key"])
        )
        has_value = coalesce(entry["value"] != "", lit(False))
        leaf = array(struct(path.alias("path"), has_value.alias("filled")))
        if depth == 1:
            return leaf
        # Bind the parsed value to a lambda variable via a one-element array to parse it only once.
        nested_leaves = transform(
            array(parse_envelope(entry["value"])),
            lambda envelope: leaves(unwrap_envelope(envelope), depth - 1, path),
        )
        return coalesce(get(nested_leaves, 0), leaf)

    return flatten(transform(map_entries(json_map), flatten_entry))
