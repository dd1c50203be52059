"""Helpers that stop Spark from re-evaluating an expensive expression at every reference."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def let_sql(bindings: dict[str, str], body: str) -> str:
    """Build a let expression that evaluates each binding once for ``body``. Bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` so downstream filters read it instead of recomputing it. Use only as a top-level column."""
    return explode(array(column))
