from functools import partial

import pytest

from factorloom.llm import frames
from factorloom.session import run_in_parallel, spool
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import documents


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_deduplication_shuffles_only_when_keys_are_duplicated(spark, request, joins):
    request.getfixturevalue(joins)
    rows = [(1, "a"), (2, "b"), (None, None)]
    docs_df = spool(documents(spark, rows).withColumn("own", frames.document_key()))
    assert "Exchange" not in get_physical_plan(
        frames.deduplicate_by_key(docs_df, "own", docs_df.select("own"))
    )
    duplicated_df = docs_df.union(docs_df.filter("doc_id IS DISTINCT FROM 1"))
    deduplicated_df = frames.deduplicate_by_key(
        duplicated_df, "own", duplicated_df.select("own")
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [rows[2], *rows[:2]]


def test_concurrent_writes_restore_session_config(spark):
    original_value = spark.conf.get(frames._SHUFFLE_CLEANUP_KEY)
    run_in_parallel(
        spark, *[partial(frames.settle, spark.range(10**n)) for n in range(5)]
    )
    assert spark.conf.get(frames._SHUFFLE_CLEANUP_KEY) == original_value == "false"
