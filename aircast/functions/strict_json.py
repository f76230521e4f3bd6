"""Strict parsing of JSON that may be truncated, concatenated or mistyped. Duplicate keys keep the last value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def is_single_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON value.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array with its SHA-256 digest
    as a sentinel. A text cannot contain its own digest, so the sentinel is the second element only if the whole text
    parsed as the first.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return coalesce(
        get(from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 1) == sentinel,
        lit(False),
    )


def parse_json_column(
    df: DataFrame, input_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `input_col` with `schema` into `output_col`, which is null unless the input is exactly one such JSON value.

    The schema's leaf fields are VARIANTs expected to hold numbers. A field that does not match the schema becomes null
    without affecting its siblings. A single `from_json` call cannot guarantee this, so rows it marks as corrupt fall
    back to parsing one nesting level at a time.
    """
    wrapped = concat(lit('{"document":'), input_col, lit("}"))
    parsed = from_json(
        wrapped, f"document {schema}, rejected STRING", _STRICT_JSON_OPTIONS
    )
    fast_path = when(is_single_json_value(col(input_col)), parsed)
    # Blank out string values first so that a string containing JSON is not mistaken for an object or array.
    sanitized = regexp_replace(
        input_col,
        rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")|\s+',
        "$1$2$3",
    )
    fallback = _parse_nested_json(sanitized, DataType.fromDDL(schema))
    result = when(isnull("_quick.rejected"), col("_quick.document")).otherwise(fallback)
    # Exploding a single-element array blocks predicate pushdown, which would repeat the parse in each later filter.
    return (
        df.withColumn("_quick", fast_path)
        .withColumn(output_col, explode(array(result)))
        .drop("_quick")
    )


def json_integer(variant: str, data_type: str = "BIGINT") -> str:
    """Build SQL that casts a VARIANT to `data_type`, or returns null unless it is a JSON integer within range."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS {data_type}), NULL)"


def json_number(variant: str) -> str:
    """Build SQL that casts a VARIANT to DOUBLE, or returns null unless it is a JSON number."""
    return f"if(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS DOUBLE))"


def _parse_nested_json(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = when(text.startswith("["), from_json(text, "ARRAY<STRING>"))
        return transform(
            elements, lambda element: _parse_nested_json(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        string_schema = ", ".join(f"`{name}` STRING" for name in data_type.names)
        wrapped_struct = when(
            text.startswith("{"), array(from_json(text, string_schema))
        )

        def parse_fields(raw: Column) -> Column:
            return struct(
                *(
                    _parse_nested_json(raw[field.name], field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                )
            )

        return get(transform(wrapped_struct, parse_fields), 0)
    return try_parse_json(text)
