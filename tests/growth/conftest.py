from __future__ import annotations

import pytest

from loadline.history import incremental
from loadline.sinks.batch_store import BatchStore


@pytest.fixture
def batches_are_large(monkeypatch):
    """Lower the small-batch threshold so the test data takes the large-batch path."""
    monkeypatch.setitem(vars(incremental), "FEW_SUMS", 100)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each batch store table, keyed by table name."""
    dfs_by_table = {}
    original_write_all = BatchStore._write_all

    def spy_write_all(store, part, batch_id, changes):
        dfs_by_table.update({table.name: df for table, df in changes.items()})
        return original_write_all(store, part, batch_id, changes)

    monkeypatch.setattr(BatchStore, "_write_all", spy_write_all)
    return dfs_by_table


@pytest.fixture
def counting_reads(spark):
    """Provide a function that returns an instrumented DataFrame and an accumulator of rows read."""

    def instrument(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return instrument
