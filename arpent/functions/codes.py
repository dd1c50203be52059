"""Expressions for postal, municipality and region codes, which are always strings, never numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def unpadded(code: str) -> Column:
    """Strip leading zeros from a code, since some sources drop them."""
    return expr(f"trim(LEADING '0' FROM {code})")


def department_code(postal_code: str) -> Column:
    return expr(f"left({postal_code}, 2)")
