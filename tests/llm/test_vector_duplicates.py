import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringrank.llm import jobs
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.vector_duplicates import QuantizedVectors, vector_duplicates
from ringrank.sources.tables import create_small_df
from tests.llm.support import collect_by_id, label_components


def _make_vectors_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(dict.fromkeys(["copies", "original", "kept"], F.lit("extra")))


def _collect_components(result_df) -> dict:
    return collect_by_id(result_df, "n_links", "component_id", key="vec_id")


def _brute_force_components(rows) -> dict:
    edges = [
        (id_a, id_b)
        for (id_a, u, label_a), (id_b, v, label_b) in combinations(rows, 2)
        if label_a == label_b
        and math.sumprod(u, v) / (math.hypot(*u) * math.hypot(*v)) >= 0.93
    ]
    degrees = Counter(vertex for edge in edges for vertex in edge)
    components = label_components((row[0] for row in rows), edges)
    return {
        vec_id: (degrees[vec_id], component_id)
        for vec_id, component_id in components.items()
    }


def test_matches_brute_force_on_sample_data(spark, medium):
    rows = read_corpus_table(spark, medium, "embeddings").collect()
    assert _collect_components(
        jobs.vector_duplicate_groups(spark, medium)
    ) == _brute_force_components(rows)


def test_clusters_near_threshold_match_brute_force_across_tiles(
    spark, huge, monkeypatch
):
    monkeypatch.setattr("ringrank.llm.vector_duplicates._NUMBERS_AT_ONCE", 200)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4, 24)).repeat(70, axis=0) + rng.normal(
        0, 0.33, (280, 24)
    )
    vectors = np.vstack([vectors, vectors[:3].repeat(40, axis=0)])
    rows = [
        (vec_id, vector, vec_id % 7 // 6)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    assert _collect_components(
        vector_duplicates(_make_vectors_df(spark, rows), slice_rows=40)
    ) == _brute_force_components(rows)


@pytest.mark.parametrize("slice_rows", [1, 2048])
def test_threshold_is_exact_despite_int8_quantization(spark, slice_rows):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, make_unit_vector(1), 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (3, make_unit_vector(1), 2),
        (4, make_unit_vector(0.93 - 1e-12), 2),
    ]
    actual = _collect_components(
        vector_duplicates(_make_vectors_df(spark, rows), slice_rows=slice_rows)
    )
    assert actual == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4)}


@pytest.mark.parametrize("slice_rows", [1, 2048])
def test_invalid_or_incomparable_vectors_remain_singletons(spark, slice_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = {vec_id: (0, vec_id) for vec_id, _, _ in rows}
    rows += [(30, [1e-300] * 2, 1), *[(31, [1e300] * 2, 1)] * 2, (None, [1.0] * 2, 1)]
    actual = _collect_components(
        vector_duplicates(_make_vectors_df(spark, rows), slice_rows=slice_rows)
    )
    assert actual == {**singletons, 30: (1, 30), 31: (1, 30)}


def test_empty_input_returns_no_rows(spark):
    assert vector_duplicates(_make_vectors_df(spark, [])).count() == 0


@pytest.mark.parametrize("width", [1, 3, 64, 2000])
def test_cosine_upper_bounds_are_valid_and_tight(width):
    vectors = np.random.default_rng(width).laplace(size=(200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        QuantizedVectors.of(vectors).upper_bounds(*[np.arange(200)] * 2)
        - unit_vectors @ unit_vectors.T
    )
    assert 0 <= slack.min() and slack.max() < 0.05
