"""Test the scoring formula and bands against hand-calculated values."""

import pytest

from ringrank import DEFAULTS
from ringrank.functions import bands, formula, phones
from ringrank.operators.scoring import with_final_score
from ringrank.settings import LAYERS
from ringrank.sources.tables import create_small_df

_METRICS_SCHEMA = ", ".join(
    f"answer_rate_{layer} double, days_since_last_{layer} int, attempts_30d_{layer} int"
    for layer in LAYERS
)


@pytest.mark.parametrize(
    ("metrics", "scores", "letter"),
    [
        ((0.50, 45, 1, 0.42, 45, 3), (0.64, 0.592, 62.56), "B"),
        ((0.03, 5, 7, 0.08, 2, 14), (0.078, 0.108, 8.7), "E"),
        ((0.00, 0, 1, 0.45, 0, 3), (0.26, 0.53, 34.1), "D"),
        ((0.40, 35, 1, 0.30, 10, 4), (0.58, 0.36, 51.4), "C"),
        ((0.05, 10, 3, 0.30, 10, 4), (0.21, 0.36, 25.5), "D"),
        ((0.30, 40, 0, 0.30, 65, 0), (0.52, 0.58, 53.8), "C"),
        ((0.30, 40, 0, 0.30, 5, 0), (0.52, 0.44, 49.6), "C"),
        ((0.50, 60, 0, 0.50, 13, 12), (0.70, 0.36, 59.8), "C"),
        ((0.30, 30, 3, 0.10, 60, 0), (0.44, 0.46, 44.6), "C"),
        ((0.00, -3, 6, 0.00, -3, 12), (0.06, 0.06, 6.0), "E"),
        ((1.00, 60, 1, 1.00, 60, 3), (1.0, 1.0, 100.0), "A"),
    ],
)
def test_worked_examples(spark, metrics, scores, letter):
    layer_scores = {
        f"score_{layer}": formula.layer_score(layer, DEFAULTS) for layer in LAYERS
    }
    df = create_small_df(spark, [metrics], _METRICS_SCHEMA).withColumns(layer_scores)
    row = with_final_score(df, DEFAULTS).first()
    assert (row.score_phone, row.score_client, row.score_final) == pytest.approx(scores)
    assert row.score_class[0] == letter


def _assert_mapping(spark, schema: str, expression, expected: dict) -> None:
    df = create_small_df(spark, zip(expected), schema).select("*", expression)
    assert dict(df.collect()) == expected


def test_step_thresholds_are_inclusive(spark):
    recency = {
        None: None,
        -1: 0.3,
        13: 0.3,
        14: 0.5,
        29: 0.5,
        30: 0.7,
        59: 0.7,
        60: 1.0,
    }
    _assert_mapping(
        spark, "days_since_last_phone int", formula.recency("phone", DEFAULTS), recency
    )
    phone_relief = {1: 1.0, 2: 0.6, 3: 0.6, 4: 0.3, 5: 0.3, 6: 0.0}
    _assert_mapping(
        spark, "attempts_30d_phone int", formula.relief("phone", DEFAULTS), phone_relief
    )
    client_relief = {3: 1.0, 4: 0.6, 7: 0.6, 8: 0.3, 11: 0.3, 12: 0.0}
    _assert_mapping(
        spark,
        "attempts_30d_client int",
        formula.relief("client", DEFAULTS),
        client_relief,
    )


def test_score_class_uses_unrounded_score(spark):
    expected = {
        80.0: "A",
        79.999: "B",
        60.0: "B",
        40.0: "C",
        20.0: "D",
        19.999: "E",
        None: None,
    }
    class_letter = formula.score_class(DEFAULTS).substr(1, 1)
    _assert_mapping(spark, "score_final double", class_letter, expected)


def test_top_band_lower_bound_is_exclusive(spark):
    labels = {
        0.41: "excellent",
        0.40: "good",
        0.20: "good",
        0.05: "weak",
        0.049: "critical",
    }
    _assert_mapping(spark, "answer_rate_phone double", bands.answer_band(), labels)
    labels = {
        51: "overworked",
        50: "high",
        21: "high",
        20: "moderate",
        6: "moderate",
        5: "low",
    }
    _assert_mapping(spark, "attempts_phone bigint", bands.exposure_band(), labels)


def test_layer_without_history_gets_base_score():
    assert [formula.base_score(layer, DEFAULTS) for layer in LAYERS] == [0.26, 0.26]


def test_phone_normalization_and_validation(spark):
    # These phone numbers are synthetic.
    normalized = {
        "0(11) 8765-4321\t": "1187654321",
        "１１": "",
        "00": "",
        "x10": "10",
        None: None,
    }
    _assert_mapping(spark, "phone string", phones.normalize_phone("phone"), normalized)
    dialable = dict.fromkeys(["1187654321", "11987654321", "11111111112"], True)
    dialable |= dict.fromkeys(
        ["1" * 10, "9" * 11, "118765432", "1187654321\n", "", None], False
    )
    _assert_mapping(spark, "phone string", phones.is_dialable("phone"), dialable)
