"""Hash digests that reduce shuffle size by replacing wide typed values used only for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace, sha2, struct, to_json, unhex
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


def comparison_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest that groups rows the same way as ``columns``.

    Hashing supports numbers, booleans and strings, in arrays and structs of any depth. For other types, such as
    maps or timestamps, JSON equality differs from value equality, so the key falls back to a struct of the values.
    """
    values = struct(*columns)
    schema = df.select(*columns).schema
    leaves = _leaf_types(schema)
    if not all(
        leaf == StringType() or isinstance(leaf, NumericType | BooleanType)
        for leaf in leaves
    ):
        return values
    json_text = to_json(values.cast(_to_binary_type(schema)))
    if any(isinstance(leaf, FloatType | DoubleType) for leaf in leaves):
        # Spark groups -0.0 with 0.0. Binary values are Base64-encoded, so this pattern can only match a number.
        json_text = regexp_replace(json_text, r"-0\.0\b", "0.0")
    return unhex(sha2(json_text, 256))


def _leaf_types(data_type: DataType) -> list[DataType]:
    if isinstance(data_type, StructType):
        return [leaf for field in data_type for leaf in _leaf_types(field.dataType)]
    if isinstance(data_type, ArrayType):
        return _leaf_types(data_type.elementType)
    return [data_type]


def _to_binary_type(data_type: DataType) -> DataType:
    """Recursively replace string types with binary, and field names with their positions."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(str(i), _to_binary_type(field.dataType))
                for i, field in enumerate(data_type)
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_binary_type(data_type.elementType))
    return BinaryType() if isinstance(data_type, StringType) else data_type
