"""Scalability tests for matching spelling variants by edit distance."""

from __future__ import annotations

from loadline.folders import materialize
from loadline.operators.edit_distance import find_one_edit_edges
from tests.support import count_exchange_rows


def test_deletion_variants_of_small_name_table_are_not_broadcast(spark):
    edges = find_one_edit_edges(
        materialize(spark.range(200).selectExpr("md5(string(id)) AS text"))
    )
    assert count_exchange_rows(edges, "Broadcast") == 0
    assert count_exchange_rows(edges, "Shuffle") >= 200 * 32
