"""Validates the key column of a boundaries table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MAX_CODE_LENGTH = 5


class KeyViolationError(ValueError):
    """Raised when a key is null, duplicated or too long."""


def find_key_violations(
    df: DataFrame, key: str, *extra_aggs: Column, max_length: int = MAX_CODE_LENGTH
) -> DataFrame:
    """Return one row per key and ``violation`` (null, duplicate or too_long), with ``row_count`` and ``extra_aggs``."""
    violations = f"""IF({key} IS NULL, array('null'),
        array(IF(row_count > 1, 'duplicate', NULL), IF(length({key}) > {max_length}, 'too_long', NULL)))"""
    key_counts = df.groupBy(key).agg(expr("count(*) AS row_count"), *extra_aggs)
    exploded = key_counts.selectExpr(
        key, f"explode({violations}) AS violation", *key_counts.columns[1:]
    )
    return exploded.filter("violation IS NOT NULL")


def validate_keys(df: DataFrame, key: str, max_length: int = MAX_CODE_LENGTH) -> None:
    if examples := find_key_violations(df, key, max_length=max_length).take(5):
        summary = ", ".join(f"{row[key]!r} ({row.violation})" for row in examples)
        raise KeyViolationError(f"{key} cannot serve as a key, for example: {summary}")
