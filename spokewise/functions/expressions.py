"""Helpers that keep large column expressions cheap to plan and to run."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    explode_outer,
    from_json,
    lit,
    transform,
    try_element_at,
    when,
)


def array_literal(values: np.ndarray) -> Column:
    """Build a nested numeric array as one constant-folded literal; ``lit`` would create an expression per element."""
    element_type = "bigint" if np.issubdtype(values.dtype, np.integer) else "double"
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + element_type + ">" * values.ndim,
    )


def count_at_or_below(boundaries: np.ndarray, value: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``value``, using binary search."""
    boundaries_col = array_literal(boundaries)
    strides = 2 ** np.arange(len(boundaries).bit_length())[::-1]

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundaries_col, index + stride) <= value, index + stride
        ).otherwise(index)

    return aggregate(lit(strides.tolist()), lit(0), search_step)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so that downstream filters and joins reference it instead of inlining it.

    Predicate pushdown inlines a column's expression into every filter on it. This re-evaluates expensive
    expressions, and the copies multiply across chained steps. A generator acts as an optimization barrier.
    """
    return explode_outer(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
