"""Toxicity severity grading with cumulative-link ordinal regression.

Features are counts of words and their prefix stems over the whole text, normalized by the square
root of its word count. Feature selection runs in Spark on a bounded sample of labeled documents,
and only the selected features are collected to the driver for fitting. Weights are non-negative, so
benign words cannot offset abusive ones. Scoring is a single pass without a shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.llm.corpus import select_unique_texts, limit_text_batches, text_or_empty
from ringrank.llm.ordinal import Examples, fit_ordinal
from ringrank.llm.sketches import SimilarityConfig
from ringrank.sources.files import Location
from ringrank.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7)
# Maximum feature length, which bounds the model size. Stems of longer words are still eligible.
_LONGEST_CUE = 64
# Tokenize in chunks, because tokenized text takes many times the memory of the raw text.
_TEXT_BYTES_AT_ONCE = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the severity model.

    At most `sample_rows` labeled documents are sampled by a hash of their id, and near duplicates
    are removed. Feature selection keeps the `max_cues` features most associated with toxic
    documents, with a G statistic of at least `min_evidence`. If the labels are binary, toxic
    documents are binned into grades 1 to `derived_grades` by score quantile from an initial fit,
    and the model is then refitted on those grades.
    """

    sample_rows: int = 20_000
    max_cues: int = 2_000
    min_evidence: float = 10.0
    derived_grades: int = 3
    lasso: float = 0.02
    ridge: float = 0.001


@dataclass(frozen=True)
class SeverityModel:
    """Fitted feature `weights` and ascending cutpoints (`cuts`) between adjacent `grades`."""

    weights: dict[str, float]
    cuts: list[float]
    grades: list[int]

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).create(json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        return cls(**json.loads(Location(spark, path).read_text()))


def fit_severity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to the documents with a `grade` in `labels` (0 is clean, higher is more severe).

    Labels with nulls or no matching document are ignored, and duplicate labels resolve to the
    highest grade. Documents are deduplicated by id. If no feature discriminates between grades, the
    model always predicts the lowest grade. With no labels, it predicts every document as clean.
    """
    limit_text_batches(docs.sparkSession)
    sample = _deduplicate_sample(
        _sample_labeled_documents(select_unique_texts(docs), labels, config.sample_rows)
    )
    grade_counts = dict(sample.groupBy("grade").count().collect())
    grades = sorted(grade_counts) or [0]
    vocabulary = (
        _select_features(sample, grade_counts, config) if len(grades) > 1 else []
    )
    if not vocabulary:
        return SeverityModel({}, [], grades[:1])
    examples = _collect_examples(sample, vocabulary, grades)
    weights, cutpoints = fit_ordinal(examples, config.lasso, config.ridge)
    if grades == [0, 1] and config.derived_grades > 1:
        examples = _regrade_examples(examples, weights, config.derived_grades)
        weights, cutpoints = fit_ordinal(examples, config.lasso, config.ridge)
        grades = list(range(len(cutpoints) + 1))
    nonzero_weights = {
        feature: weight
        for feature, weight in zip(vocabulary, weights.tolist())
        if weight > 0
    }
    return SeverityModel(nonzero_weights, cutpoints.tolist(), grades)


def grade_documents(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Predict the toxicity of each row of `docs` from its full text.

    Returns `doc_id`, the `grade_probabilities`, the `expected_severity`, the median `grade`, the
    `toxic_probability` of any grade above 0, and a `toxic` flag set if that is at least `cutoff`.

    Null and empty texts have no features and get the model's minimum severity. Each row is scored
    independently, even if its id is null or duplicated. Empty input produces empty output.
    """
    scored = docs.select("doc_id", _score(docs.sparkSession, model).alias("score"))
    exceedance_probs = _exceedance_probabilities(model, F.col("score"))
    grade_probs = [
        prob - next_prob
        for prob, next_prob in zip(exceedance_probs, [*exceedance_probs[1:], 0.0])
    ]
    expected_severity = sum(
        grade * prob for grade, prob in zip(model.grades, grade_probs)
    )
    median_candidates = [
        F.when(prob >= 0.5, grade)
        for grade, prob in zip(model.grades, exceedance_probs)
    ]
    toxic_probability = _toxic_probability(model, F.col("score"))
    return scored.select(
        "doc_id",
        F.array(grade_probs).alias("grade_probabilities"),
        expected_severity.alias("expected_severity"),
        F.coalesce(*reversed(median_candidates)).alias("grade"),
        toxic_probability.alias("toxic_probability"),
        (toxic_probability >= cutoff).alias("toxic"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Drop the rows that `grade_documents` would flag as toxic, preserving all columns."""
    return docs.filter(
        _toxic_probability(model, _score(docs.sparkSession, model)) < cutoff
    )


def _exceedance_probabilities(model: SeverityModel, score: Column) -> list[Column]:
    return [F.lit(1.0), *(1 / (1 + F.exp(cutpoint - score)) for cutpoint in model.cuts)]


def _toxic_probability(model: SeverityModel, score: Column) -> Column:
    exceedance_by_grade = zip(model.grades, _exceedance_probabilities(model, score))
    return next((prob for grade, prob in exceedance_by_grade if grade > 0), F.lit(0.0))


def _score(spark: SparkSession, model: SeverityModel) -> Column:
    limit_text_batches(spark)
    vocabulary = list(model.weights)
    weights = np.array(list(model.weights.values()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts, vocabulary)
        return pa.array(
            np.bincount(rows, values * weights[columns], len(texts)), pa.float64()
        )

    return score(text_or_empty())


def _sample_labeled_documents(
    texts: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    return materialize(texts.join(F.broadcast(materialize(sampled_labels)), "doc_id"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near duplicates per grade, keeping documents with the lowest id in all their LSH buckets.

    Otherwise every word of a heavily duplicated toxic page would be selected as a feature,
    displacing informative ones.
    """
    similarity = SimilarityConfig(bands=12, band_samples=4)

    @F.arrow_udf("array<long>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        signatures = [
            similarity.samples(similarity.shingles(text.as_py())) for text in texts
        ]
        return pa.array(similarity.band_keys(np.array(signatures)).tolist())

    representative_ids = (
        sample.withColumn(
            "key", F.explode(compute_band_keys(F.col("text").cast("binary")))
        )
        .groupBy("grade", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") == similarity.bands)
    )
    return sample.join(F.broadcast(materialize(representative_ids)), "doc_id", "semi")


def _select_features(
    sample: DataFrame, grade_counts: dict[int, int], config: TrainingConfig
) -> list[str]:
    """Select features overrepresented in documents above the lowest grade, using a G-test."""
    min_grade = min(grade_counts)
    num_clean = grade_counts[min_grade]
    num_toxic = sum(grade_counts.values()) - grade_counts[min_grade]

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["grade"].to_numpy() > min_grade
            for rows, word_ids, features in _features(batch["text"]):
                for feature in map(pc.dictionary_encode, features):
                    names = feature.dictionary
                    feature_ids = feature.indices.fill_null(-1).to_numpy()
                    doc_indices, feature_indices, _ = _count_pairs(
                        rows, feature_ids[word_ids]
                    )
                    counts = {
                        "feature": names,
                        "seen": np.bincount(feature_indices, None, len(names)),
                    }
                    counts["hits"] = np.bincount(
                        feature_indices[is_toxic[doc_indices]], None, len(names)
                    )
                    yield pa.record_batch(counts)

    def g_term(observed: Column, row_total: Column, column_total: int) -> Column:
        expected = row_total * (column_total / (num_clean + num_toxic))
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    present = F.col("seen")
    toxic_present = F.col("hits")
    absent = num_clean + num_toxic - present
    toxic_absent = num_toxic - toxic_present
    g_statistic = g_term(toxic_present, present, num_toxic) + g_term(
        present - toxic_present, present, num_clean
    )
    g_statistic += g_term(toxic_absent, absent, num_toxic) + g_term(
        absent - toxic_absent, absent, num_clean
    )
    top_features = (
        sample.mapInArrow(count_doc_frequencies, "feature string, seen long, hits long")
        .groupBy("feature")
        .agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits"))
        .filter(
            (toxic_present * num_clean > (present - toxic_present) * num_toxic)
            & (F.length("feature") <= _LONGEST_CUE)
        )
        .filter(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_cues)
    )
    return [row.feature for row in top_features.collect()]


def _collect_examples(
    sample: DataFrame, vocabulary: list[str], grades: list[int]
) -> Examples:
    """Collect the sample's sparse feature matrix to the driver.

    It has at most `sample_rows` times `max_cues` entries, and usually far fewer.
    """

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, values = _extract_features(batch["text"], vocabulary)
            doc_ids = batch["doc_id"].take(rows)
            yield pa.record_batch({"doc_id": doc_ids, "cue": columns, "value": values})

    labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    entries = sample.mapInArrow(
        vectorize_batches, "doc_id long, cue long, value double"
    ).toArrow()
    doc_ids, columns, values = (
        column.to_numpy() for column in entries.sort_by("doc_id")
    )
    rows = labels["doc_id"].to_numpy().searchsorted(doc_ids)
    return Examples(
        np.searchsorted(grades, labels["grade"]), rows, columns, values, len(vocabulary)
    )


def _regrade_examples(
    examples: Examples, weights: np.ndarray, num_grades: int
) -> Examples:
    """Bin the toxic examples into grades by score quantile."""
    is_toxic = examples.grades > 0
    scores = examples.scores(weights)
    bin_edges = np.quantile(scores[is_toxic], np.arange(1, num_grades) / num_grades)
    grades = is_toxic * (1 + bin_edges.searchsorted(scores))
    return replace(examples, grades=np.unique(grades, return_inverse=True)[1])


def _extract_features(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-term matrix in COO format: rows, columns and values."""
    vocabulary_array = pa.array(vocabulary, pa.string())
    doc_lengths = np.zeros(len(texts))
    entries = [np.zeros((3, 0), np.int64)]
    for rows, word_ids, features in _features(texts):
        doc_lengths += np.bincount(rows, minlength=len(texts))
        for feature in features:
            feature_ids = (
                pc.index_in(feature, vocabulary_array).fill_null(-1).to_numpy()
            )
            entries.append(np.stack(_count_pairs(rows, feature_ids[word_ids])))
    rows, columns, counts = np.hstack(entries)
    return rows, columns, counts / np.sqrt(doc_lengths[rows])


def _features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.Array]]]:
    """Tokenize texts in chunks, yielding each token's row index and word id, plus feature arrays.

    There is one array per feature type, indexed by word id and null where the type does not apply.
    """
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_AT_ONCE
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, count in zip(starts, counts):
        lowercased = pc.utf8_lower(texts.slice(start, count))
        normalized = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN\s]+", " ")
        token_lists = pc.ascii_split_whitespace(normalized)
        words = token_lists.flatten().dictionary_encode()
        word_lengths = pc.utf8_length(words.dictionary)
        features = [pc.if_else(pc.greater(word_lengths, 0), words.dictionary, None)]
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(words.dictionary, stem_length, 2**31, "*")
            features.append(
                pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
            )
        yield start + pc.list_parent_indices(
            token_lists
        ).to_numpy(), words.indices.to_numpy(), features


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs and their counts, ignoring negative column indices."""
    is_valid = columns >= 0
    packed_keys, counts = np.unique(
        rows[is_valid] << 32 | columns[is_valid], return_counts=True
    )
    return packed_keys >> 32, packed_keys & (2**32 - 1), counts
