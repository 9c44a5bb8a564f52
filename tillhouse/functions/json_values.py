"""Parse schemaless JSON into variant values and serialize results as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep null fields in the output and format timestamps as ISO 8601 with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(json_col: str) -> Column:
    """Parse a JSON array, returning null unless the input is exactly one complete array.

    Spark's parser stops after the first value and would accept `[1] junk`. The input is therefore
    parsed as `[<input>,[<hash>]]`: the hash sentinel is second only if the input is a single value.
    """
    sentinel = F.expr(f"concat('[', xxhash64({json_col}), ']')")
    wrapped = F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    parsed = F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed), lambda pair: F.get(pair, 1).cast("string") == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def get_json_type(variant_col: str) -> Column:
    """Return `object`, `array`, `string`, `number`, `boolean` or `null`, or SQL null if missing."""
    return F.expr(f"""try_element_at(
            map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean',
                'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number', 'VOID', 'null'),
            regexp_extract(schema_of_variant({variant_col}), '^[A-Z]+', 0)
        )""")


def to_json_text(struct_col: Column | str) -> Column:
    """Serialize a struct as JSON using `JSON_OPTIONS`."""
    return F.to_json(struct_col, JSON_OPTIONS)
