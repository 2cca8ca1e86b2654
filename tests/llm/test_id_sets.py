import pytest

from ringrank.llm.id_sets import IdSet
from tests.llm.support import make_corpus
from tests.support import values

# The minimum and maximum ids, plus ids on both sides of bitmap block boundaries.
BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 2**63 - 1]


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize("first", [0, 1])
def test_pick_and_drop_split_rows_by_membership(spark, request, shuffled, first):
    if shuffled:
        request.getfixturevalue("huge")
    members = BOUNDARY_IDS[first::2]
    non_members = BOUNDARY_IDS[1 - first :: 2]
    docs = make_corpus(spark, [(doc_id, "text") for doc_id in [None, *BOUNDARY_IDS]])
    id_set = IdSet.of(
        make_corpus(
            spark, [(doc_id, "") for doc_id in [None, 1000, *members, *members]]
        )
    )
    matched = id_set.pick(docs)
    unmatched = id_set.drop(docs)
    assert matched.dtypes == unmatched.dtypes == docs.dtypes
    assert values(matched, "doc_id") == members and values(unmatched, "doc_id") == [
        None,
        *non_members,
    ]


def test_dense_ids_share_bitmap_rows(spark):
    assert IdSet.of(spark.range(6400).toDF("doc_id")).bitmaps.count() == 100


def test_empty_set_matches_no_rows(spark):
    id_set = IdSet.of(make_corpus(spark, []))
    docs = make_corpus(spark, [(1, "text")])
    assert id_set.pick(docs).count() == 0 and id_set.drop(docs).count() == 1
