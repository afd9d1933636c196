"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline_outer, isnan, lit, struct, when


def fill_missing(column: Column, default: float | None) -> Column:
    """Replace null and NaN values with ``default``."""
    return when(is_missing(column), lit(default)).otherwise(column)


def is_missing(column: Column) -> Column:
    """Return whether a numeric value is null or NaN."""
    return column.isNull() | isnan(column)


def finite_or_null(column: Column) -> Column:
    """Replace infinite values and NaN (which Spark sorts above infinity) with null."""
    return when(F.abs(column) < float("inf"), column)


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    After a plain ``select("parsed.*")`` the optimizer inlines the expression into every downstream
    filter on those fields. A generator prevents this because it blocks predicate pushdown.
    """
    return inline_outer(array(struct_col))


def evaluate_once(aliased_col: Column) -> Column:
    """Evaluate a single aliased column once per row using :func:`expand_struct`."""
    return expand_struct(struct(aliased_col))
