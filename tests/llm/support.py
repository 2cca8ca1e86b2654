"""Helpers for building and checking test corpora. All text in this directory is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.sources.tables import create_small_df
from tests.support import collect_records

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size count kept copies rate score words name part doc.id _salt".split()
)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (id, text) or (id, text, source) rows, adding conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    docs = create_small_df(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random pronounceable pseudo-words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def edited(words: list[str], num_edits: int, seed: int) -> str:
    """Join `words` into a text, replacing `num_edits` of them at random positions."""
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each id to a tuple of `columns`, or a scalar for a single column. Ids must be unique."""
    rows = collect_records(df)
    values_by_id = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return (
        values_by_id
        if len(columns) > 1
        else {row_id: value for row_id, (value,) in values_by_id.items()}
    )


def label_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Find each node's connected component by running label propagation to convergence."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def collect_spans(df: DataFrame) -> dict[int, list[tuple[str, int, int]]]:
    spans_by_id = collect_by_id(df, "spans")
    return {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, spans in spans_by_id.items()
    }
