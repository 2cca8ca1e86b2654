from collections import Counter

import corpus_pipeline
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.near_duplicates import find_near_duplicates
from ringrank.sources.outputs import read_stored_table
from tests.llm.support import collect_by_id, make_corpus
from tests.support import stopped_at_commit, values


def test_resumes_after_failure_and_applies_every_stage(spark, medium, output):
    with stopped_at_commit(2):
        corpus_pipeline.run(spark, medium, output_dir=output)
    files_before_resume = read_stored_table(spark, f"{output}/toxicity").inputFiles()
    packed_df = corpus_pipeline.run(spark, medium, output_dir=output, resume=True)
    stage_dfs = [
        read_stored_table(spark, f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df = stage_dfs
    assert non_toxic_df.inputFiles() == files_before_resume
    assert all(df.dtypes == read_corpus_table(spark, medium).dtypes for df in stage_dfs)

    ids_by_stage = [set(values(df, "doc_id")) for df in stage_dfs]
    assert ids_by_stage[0] > ids_by_stage[1] > ids_by_stage[2] > ids_by_stage[3]
    labels = collect_by_id(read_corpus_table(spark, medium, "labels"), "toxic")
    assert sum(
        (doc_id in ids_by_stage[0]) == toxic for doc_id, toxic in labels.items()
    ) < 0.02 * len(labels)
    assert (
        exact_deduped_df.count() == exact_deduped_df.select("text").distinct().count()
    )
    assert find_near_duplicates(near_deduped_df).filter("NOT kept").count() == 0

    word_counts, packed_counts = Counter(), Counter()
    for doc_id, text in values(mixed_df, "doc_id", "text"):
        word_counts[doc_id] += len(text.encode().split())
    for doc_id, size in values(packed_df, "doc_id", "size"):
        packed_counts[doc_id] += size
    assert packed_counts == word_counts and max(values(packed_df, "copy")) > 1
    assert max(Counter(values(packed_df, "bin_id", "doc_id")).values()) == 1


def test_all_stages_handle_edge_case_rows(spark, small):
    rows = [
        (1, None, None),
        (2, ""),
        (None, "x"),
        (3, "x y"),
        (3, "x y"),
        (4, "X\nY"),
        (5, "x  y"),
    ]
    docs = make_corpus(spark, [*rows, (6, "z " * 3000)])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small).checkpoint()
    assert values(docs, "doc_id", "size") == [(3, 2), (6, 952), (6, 2048)]


def test_empty_corpus_returns_no_rows(spark, small, output):
    for table in ("documents", "labels"):
        read_corpus_table(spark, small, table).limit(0).write.parquet(
            f"{output}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, output).count() == 0
