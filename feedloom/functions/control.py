"""Variable binding and loops within a single column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    concat,
    explode,
    flatten,
    get,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)

# Two nested loops of this length give 1,024 iterations, which covers Spark's JSON nesting limit of 1,000.
_LOOP_LENGTH = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def find_first(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that matches ``predicate``, or null."""
    return get(F.filter(values, lambda value: predicate(value)), 0)


def traverse_tree(roots: Column, get_children: Callable[[Column], Column]) -> Column:
    """Return all nodes of a JSON tree in breadth-first order, starting from the ``roots`` array.

    Depth is determined per row, so no extra scan is needed to measure it and the expression also
    works on streams. ``get_children`` may return null for a leaf. Evaluation fails if the tree is
    deeper than any JSON value Spark can hold.
    """

    def expand_level(state: Column) -> Column:
        level = state["level"]
        next_level = flatten(
            array_compact(transform(level, lambda node: get_children(node)))
        )
        return struct(
            concat(state["seen"], level).alias("seen"), next_level.alias("level")
        )

    def build_loop(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda initial_state: aggregate(
            array_repeat(lit(0), _LOOP_LENGTH),
            initial_state,
            lambda state, _: when(size(state["level"]) > 0, step(state)).otherwise(
                state
            ),
        )

    initial_state = let(
        roots,
        lambda level: struct(F.slice(level, 1, 0).alias("seen"), level.alias("level")),
    )
    depth_error = raise_error(
        lit(f"a value is nested more than {_LOOP_LENGTH**2:,} levels deep")
    )
    final_state = build_loop(build_loop(expand_level))(initial_state)
    return let(
        final_state,
        lambda state: when(size(state["level"]) > 0, depth_error).otherwise(
            state["seen"]
        ),
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would reparse
    each document for every condition. A generator acts as a pushdown barrier.
    """
    return df.withColumn(name, explode(array(value)))
