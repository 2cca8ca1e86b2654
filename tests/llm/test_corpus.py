import pytest
from pyspark.sql import functions as F

from ringrank.llm.corpus import deduplicate_by_id
from tests.llm.support import collect_by_id, make_corpus


@pytest.mark.parametrize("shuffled", [False, True])
def test_deduplication_keeps_smallest_text_per_id(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("huge")
    rows = [
        (None, "a"),
        (1, "b"),
        (1, "a"),
        (2, "c"),
        (3, "d", "wiki"),
        (3, "d", "books"),
    ]
    docs = make_corpus(spark, [*rows, (4, "e"), *[(4, None)] * 30])
    result = deduplicate_by_id(docs)
    assert result.dtypes == docs.dtypes
    expected = {1: ("a", "web"), 2: ("c", "web"), 3: ("d", "books"), 4: (None, "web")}
    assert collect_by_id(result, "text", "source") == expected


def test_single_duplicate_id_does_not_repartition_other_rows(spark):
    docs = spark.range(0, 400, 1, 4).selectExpr(
        "greatest(id, 1) AS doc_id", "string(id) AS text"
    )
    result = deduplicate_by_id(docs).withColumn("task", F.spark_partition_id())
    partition_ids = collect_by_id(result, "task")
    assert len(partition_ids) == 399 and all(
        partition_ids[doc_id] == doc_id // 100 for doc_id in range(2, 400)
    )
