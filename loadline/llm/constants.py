"""Small lists embedded as query plan literals, for lookups without a join or a Python UDF."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadline.llm.words import bind


def constant_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Build an array literal from JSON, which reaches the JVM in one call and is constant-folded."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(
    value: Column, sorted_values: Sequence, element_type: str = "bigint"
) -> Column:
    """Count the ``sorted_values`` less than or equal to ``value``, using binary search."""
    sorted_array = constant_array(sorted_values, element_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return bind(value, search)
