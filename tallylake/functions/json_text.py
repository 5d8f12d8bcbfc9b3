"""Strict JSON validation on top of Spark's permissive parser."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallylake.schemas import BOOLEAN, STRING, build_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CORRUPT_RECORD_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "#fault"}

# Randomized so that producers cannot spoof the key. Results do not depend on its value.
_SENTINEL = f"s{secrets.token_hex(8)}"
# Group 2 captures the next JSON number; group 1 captures the preceding text, including whole strings.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches Spark's output for numbers whose original formatting it does not preserve.
_REWRITTEN_NUMBER = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'


def parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse `text` in an array followed by a sentinel, setting `#fault` on syntax or type errors.

    `from_json` ignores trailing content after the first value. The sentinel detects it, because
    it parses as the second element only if `text` is exactly one complete JSON value.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    array_type = ArrayType(build_schema(*schema, **{_SENTINEL: BOOLEAN}))
    return F.from_json(
        wrapped_json,
        build_schema(**{_SENTINEL: array_type, "#fault": STRING}),
        CORRUPT_RECORD_OPTIONS,
    )


def is_valid_parse(parsed: Column, text: Column) -> Column:
    """Check whether `parse_with_sentinel` found one valid UTF-8 JSON object matching its schema."""
    values = parsed[_SENTINEL]
    is_single_value = (F.size(values) == 2) & F.get(values, 1)[_SENTINEL]
    is_well_formed = parsed["#fault"].isNull() & F.get(values, 0).isNotNull()
    return F.coalesce(
        is_single_value & is_well_formed & F.is_valid_utf8(text), F.lit(False)
    )


def get_parsed_fields(parsed: Column) -> Column:
    """Extract the fields of a valid `parse_with_sentinel` result, including its null `#fault`."""
    return (
        parsed[_SENTINEL][0]
        .withField("`#fault`", parsed["#fault"])
        .dropFields(_SENTINEL)
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is valid UTF-8 and exactly one complete JSON object. Never null."""
    return F.exists(
        F.array(parse_with_sentinel(text, build_schema())),
        lambda parsed: is_valid_parse(parsed, text),
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: `string`, `number`, `boolean`, `object`, `array` or `null`."""
    type_names = {
        "VOI": "null",
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
    }
    type_by_prefix = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    prefix = F.coalesce(F.schema_of_variant(value), F.lit("VOID")).substr(1, 3)
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))


def extract_scalar_text(parsed: Column, text: Column, field: str) -> Column:
    """Return a field's string value or a number's original text, or null for other JSON types.

    Spark reformats non-string values, so `text` is reparsed only when `parsed` looks like one.
    """
    is_number = (
        (parsed < ":") & (F.octet_length(parsed) < 26) & parsed.rlike(_REWRITTEN_NUMBER)
    )
    is_nested = parsed.startswith("{") | parsed.startswith("[")
    needs_reparse = parsed.isin("true", "false") | is_nested | is_number
    quoted_json = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    original = F.from_json(quoted_json, f"`{field}` variant", STRICT_JSON_OPTIONS)[
        field
    ]
    is_string = F.schema_of_variant(original) == "STRING"
    return F.when(needs_reparse, F.when(is_string, original.cast("string"))).otherwise(
        parsed
    )
