"""Strict JSON parsing using Spark's `variant` type.

A variant distinguishes a missing key from a JSON null, and an object from a string containing one.
`from_json` with a struct schema loses both distinctions, and validation depends on them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.session import allow_duplicate_json_keys

# Casting to this type succeeds for all JSON objects and nothing else, without copying their fields.
ANY_OBJECT = "struct<_: boolean>"

_END_SENTINEL = "forgepulse: end of text"

# Types of JSON integers; those beyond 64 bits are decimals of 19 or more digits.
_INTEGER_TYPE = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"

# Matches the next number with a fraction or an exponent, skipping preceding strings and integers.
_NEXT_FLOAT = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)([\d.eE+-]++)'
_NUMBER_MARKER = "forgepulse: number "


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse `text` once into the column `document`, which `document_value` reads.

    Spark's parser stops after the first value, so it accepts `[1] junk`. To detect trailing
    content, the text is wrapped in an array with a sentinel, which is the second and last element
    only if the text is a single JSON value.
    """
    allow_duplicate_json_keys(df.sparkSession)
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return df.withColumn("document", F.try_parse_json(wrapped_json))


def document_value(path: Column | str = "", as_type: str = "variant") -> Column:
    """Extract the document's value at a `path` such as `.repo.name` or `[3]`, cast to `as_type`.

    Returns null if the JSON is invalid, the path is missing or the cast fails. A JSON null is
    preserved as a variant value but becomes SQL null for any other type.
    """
    is_valid = F.try_variant_get("document", "$[1]", "string") == _END_SENTINEL
    is_valid &= F.try_variant_get("document", "$[2]", "variant").isNull()
    path = f"$[0]{path}" if isinstance(path, str) else F.concat(F.lit("$[0]"), path)
    return F.when(is_valid, F.try_variant_get("document", path, as_type))


def json_array_elements(json_array: Column) -> Column:
    """Return the JSON text of each element of a JSON array, with string elements unquoted.

    Spark would parse floats as doubles, so they are temporarily encoded as marked strings to
    preserve their precision.
    """
    marked_json = F.regexp_replace(json_array, _NEXT_FLOAT, f'$1"{_NUMBER_MARKER}$2"')
    exact_elements = F.transform(
        F.from_json(marked_json, "array<string>"),
        lambda text: F.regexp_replace(
            text, rf'(?:^|"){_NUMBER_MARKER}([\d.eE+-]++)(?:"|$)', "$1"
        ),
    )
    has_floats = json_array.rlike(r"[\[:,]\s*+-?\d++[.eE][\d.eE+-]++\s*+[\]},]")
    return F.when(has_floats, exact_elements).otherwise(
        F.from_json(json_array, "array<string>")
    )


def json_kind(value: Column) -> Column:
    """Return `object`, `array`, `string`, `number`, `boolean` or `null`; SQL null if missing."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(F.try_variant_get(value, "$", ANY_OBJECT).isNotNull(), "object")
        .when(spark_type == "STRING", "string")
        .when(F.is_variant_null(value), "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def typed_value(value: Column, as_type: str) -> Column:
    """Extract a `string`, `boolean` or `bigint` without coercion, or null on a type mismatch."""
    return F.when(
        F.schema_of_variant(value) == as_type.upper(), value.try_cast(as_type)
    )


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return typed_value(value, "string")


def string_or_integer_value(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other type."""
    integer_text = F.when(
        F.schema_of_variant(value).rlike(_INTEGER_TYPE), value.try_cast("string")
    )
    return F.coalesce(string_value(value), integer_text)
