"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark's subexpression elimination does not apply inside lambdas, and the optimizer may inline a
    named column there. An array referenced that way would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def last_occurrences(items: Column | str) -> Column:
    """Return each distinct non-null ``item`` in an array with its last index as ``place``."""
    indexed_items = F.transform(
        items, lambda item, i: F.struct(item.alias("item"), i.alias("place"))
    )

    def keep_last_per_item(sorted_items: Column) -> Column:
        def is_last_occurrence(entry: Column, i: Column) -> Column:
            item = entry["item"]
            next_item = F.get(sorted_items, i + 1)["item"]
            return item.isNotNull() & ~item.eqNullSafe(next_item)

        return F.filter(sorted_items, is_last_occurrence)

    return bind(F.sort_array(indexed_items), keep_last_per_item)
