import random
from collections import defaultdict

from pyspark.sql import functions as F

from ringrank.llm import jobs
from ringrank.llm.packing import BinConstraints, pack_documents, build_packed_texts
from tests.llm.support import collect_by_id, make_corpus, generate_words
from tests.support import assert_same_rows, collect_records, values

RULES = BinConstraints(capacity=50, max_sources=2, rivals=[("a", None)])


def _rows(num_rows: int, max_words: int) -> list[tuple]:
    """Generate rows in which a third have the same text and about half come from one source."""
    rng = random.Random(num_rows)
    texts = [
        " ".join(generate_words(rng.randint(2, max_words), seed))
        for seed in range(num_rows)
    ]
    sources = rng.choices(["a", "b", "c", None], [3, 1, 1, 1], k=num_rows)
    return [
        (n, texts[n] if n % 3 else "the same words", sources[n])
        for n in range(num_rows)
    ]


def _is_valid_bin(rows: list[tuple]) -> bool:
    sources = {row[2] for row in rows}
    texts = [row[1] for row in rows]
    has_valid_texts = len(" ".join(texts).split()) <= 50 and len(set(texts)) == len(
        texts
    )
    return has_valid_texts and len(sources) <= 2 and sources != {"a", None}


def test_single_shard_matches_brute_force_best_fit_decreasing(spark):
    rows, bins = _rows(200, 50), []
    for row in sorted(rows, key=lambda row: -len(row[1].split())):
        if candidate_bins := [
            bin_rows for bin_rows in bins if _is_valid_bin([*bin_rows, row])
        ]:
            max(
                candidate_bins,
                key=lambda bin_rows: sum(len(r[1].split()) for r in bin_rows),
            ).append(row)
        else:
            bins.append([row])
    expected = {
        row[0]: bin_id for bin_id, bin_rows in enumerate(bins) for row in bin_rows
    }
    assert (
        collect_by_id(pack_documents(make_corpus(spark, rows), RULES), "bin_id")
        == expected
    )


def test_multiple_shards_satisfy_constraints_and_preserve_all_words(spark, huge):
    rows = _rows(300, 160)
    rows += [rows[1]] * 40
    docs = make_corpus(spark, rows)
    placements = pack_documents(docs, RULES, shard_pieces=100)
    assert_same_rows(
        placements, pack_documents(docs.repartition(3), RULES, shard_pieces=100)
    )
    texts = collect_by_id(build_packed_texts(docs, placements), "texts", key="bin_id")
    bins = defaultdict(list)
    doc_chunks = defaultdict(dict)
    for row in sorted(collect_records(placements), key=lambda row: row["offset"]):
        bin_rows = bins[row["bin_id"]]
        assert row["offset"] == sum(len(text.split()) for _, text, _ in bin_rows)
        bin_rows.append(
            (row["doc_id"], texts[row["bin_id"]][len(bin_rows)], row["source"])
        )
        doc_chunks[row["doc_id"], row["copy"]][row["start"]] = bin_rows[-1][1]
    assert all(map(_is_valid_bin, bins.values()))
    reconstructed = [
        (n, " ".join(map(chunks.get, sorted(chunks))))
        for (n, _), chunks in doc_chunks.items()
    ]
    assert sorted(reconstructed) == sorted(row[:2] for row in rows)


def test_respects_custom_sizes_and_clusters(spark):
    docs = make_corpus(spark, enumerate("abcdef"))
    placements = pack_documents(
        docs, RULES, size=F.lit(10), cluster=F.col("doc_id") % 2
    )
    assert collect_by_id(placements, "bin_id", "bin_size") == {
        n: (n // 2, 20) for n in range(6)
    }


def test_edge_case_rows(spark):
    rows = [(1, None), (2, " "), (None, "a"), (None, "a"), (2**62 + 1, "b c", None)]
    placements = pack_documents(
        make_corpus(spark, [*rows, (3, "w " * 100_001)]), BinConstraints(50_000)
    )
    result = values(placements, "doc_id", "copy", "start", "size", "bin_id")
    assert result == [
        (None, 1, 0, 1, 2),
        (None, 2, 0, 1, 3),
        (1, 1, 0, 0, None),
        (2, 1, 0, 0, None),
        (3, 1, 0, 50_000, 0),
        (3, 1, 50_000, 50_000, 1),
        (3, 1, 100_000, 1, 2),
        (2**62 + 1, 1, 0, 2, 2),
    ]
    assert pack_documents(make_corpus(spark, [])).count() == 0


def test_sample_has_high_bin_utilization(spark, medium):
    bin_sizes = dict(values(jobs.packed_bins(spark, medium), "bin_id", "bin_size"))
    assert sum(bin_sizes.values()) > 0.97 * 2048 * len(bin_sizes)
