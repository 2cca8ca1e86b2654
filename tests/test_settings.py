from dataclasses import replace
from datetime import UTC, datetime

import pytest

from ringrank import DEFAULTS, Layer, Period, Weights
from ringrank.settings import FACTORS, add_months, get_class_label, decimal_product


def test_constants_multiply_as_decimals():
    assert decimal_product(0.2, 0.7) == 0.14 != 0.2 * 0.7
    assert DEFAULTS.relief_factors == (0.0, 0.3, 0.6, 1.0)


def test_effective_weights():
    assert DEFAULTS.weights.effective() == dict(
        zip(FACTORS, [0.42, 0.14, 0.14, 0.18, 0.06, 0.06])
    )


@pytest.mark.parametrize("shares", [(0.5, 0.1, 0.0, 0.2, 0.1, 0.1), (1, 0, 0, 0, 0, 0)])
def test_effective_weights_round_trip(shares):
    effective = dict(zip(FACTORS, shares))
    assert Weights.from_effective(effective).effective() == pytest.approx(effective)


def test_month_arithmetic_clamps_to_month_end_and_preserves_time():
    assert add_months(datetime(2026, 8, 31, 12), -6) == datetime(2026, 2, 28, 12)
    assert add_months(datetime(2026, 1, 15), -1) == datetime(2025, 12, 15)
    assert Period.month_of(datetime(2026, 12, 31, 23)).end == datetime(2027, 1, 1)


def test_settings_are_overridden_from_json_values():
    actual = DEFAULTS.overridden(
        {
            "since": "2026-02-10",
            "class_limits": [90, 70, 50, 30],
            "weights": {"phone": {"share": 0.5}, "client": {"share": 0.5}},
        }
    )
    weights = Weights(Layer(0.5), Layer(0.5))
    since = datetime(2026, 2, 10)
    assert actual == replace(
        DEFAULTS, since=since, class_limits=(90, 70, 50, 30), weights=weights
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Layer(0.7, rate=0.9),
        lambda: Layer(0.7, rate=1.0, recency=0.2, relief=-0.2),
        lambda: Weights(Layer(0.7), Layer(0.7)),
        lambda: replace(DEFAULTS, recency_limits=(14, 30, 60)),
        lambda: replace(DEFAULTS, class_limits=(80, 60)),
        lambda: replace(DEFAULTS, fatigue_factors=(2.0, 0.7, 0.4, 0.0)),
        lambda: replace(DEFAULTS, window_days=0),
        lambda: replace(DEFAULTS, as_of=datetime(2026, 7, 1, tzinfo=UTC)),
        lambda: Period(datetime(2026, 7, 1), datetime(2026, 7, 1)),
        lambda: get_class_label("F"),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
