"""Tests that operators that write files or assign row numbers are idempotent under task retries."""

import pytest
from pyspark import TaskContext

from payrisk.llm import queries


def with_simulated_task_loss(map_in_arrow):
    """Wrap ``mapInArrow`` so each task's first attempt fails after completing its work, including file writes."""

    def patched_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a loss made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    return patched_map_in_arrow


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.token_file_contents,
        queries.packed_sequences,
        queries.duplicate_classes,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, tiny_dir, monkeypatch, query
):
    baseline_df = query(spark, tiny_dir)
    expected = sorted(baseline_df.collect())
    monkeypatch.setattr(
        type(baseline_df),
        "mapInArrow",
        with_simulated_task_loss(type(baseline_df).mapInArrow),
    )
    assert expected and sorted(query(spark, tiny_dir).collect()) == expected
