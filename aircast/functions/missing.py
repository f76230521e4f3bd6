"""Normalize NaN to null on ingestion, since NaN propagates through sums and compares greater than any number."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType


def nan_to_null(expression: str) -> str:
    """Build a SQL expression that replaces NaN with null in a floating-point expression."""
    return f"nanvl({expression}, NULL)"


def any_null(*columns: str) -> str:
    """Build a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{name} IS NULL" for name in columns)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column, including nested fields. Null structs and arrays stay null."""
    return df.selectExpr(
        *(
            f"{_nan_to_null_recursive(f'`{field.name}`', field.dataType)} AS `{field.name}`"
            for field in df.schema
        )
    )


def _nan_to_null_recursive(expression: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, DoubleType | FloatType):
        return nan_to_null(expression)
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        return f"transform({expression}, {item} -> {_nan_to_null_recursive(item, data_type.elementType, depth + 1)})"
    if isinstance(data_type, StructType):
        fields = (
            f"{_nan_to_null_recursive(f'{expression}.`{f.name}`', f.dataType, depth)} AS `{f.name}`"
            for f in data_type
        )
        return f"if({expression} IS NULL, NULL, struct({', '.join(fields)}))"
    return expression
