"""General-purpose column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def struct_of(*names: str) -> Column:
    """Build a struct from the deduplicated column names. It sorts by its fields in the given order."""
    return F.expr(f"struct({', '.join(dict.fromkeys(names))})")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``low..high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only Unicode whitespace."""
    return ~as_column(text).rlike(r"(?U)\S").eqNullSafe(True)


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters and columns use it.

    Predicate pushdown inlines a projected expression into each filter, which would parse the same
    text repeatedly. Wrapping the expression in a generator acts as an optimization barrier.
    """
    return F.explode(F.array(value))
