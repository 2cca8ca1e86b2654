"""Scoring configuration: the reference time, weights and thresholds."""

from __future__ import annotations

import calendar
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import pairwise
from typing import Any

LAYERS = ("phone", "client")
COMPONENTS = ("rate", "recency", "relief")
FACTORS = tuple(f"{component}_{layer}" for layer in LAYERS for component in COMPONENTS)

# Class labels as the dialer expects them, best first.
SCORE_CLASSES = (
    "A - Alta Probabilidade",
    "B - Boa Probabilidade",
    "C - Moderada",
    "D - Baixa",
    "E - Muito Baixa",
)
UNSCORED = "unscored"

# Minimum score to dial at each level of agent capacity.
CAPACITY_CUTOFFS = {"low": 70, "medium": 50, "high": 30, "mass": 20}

# Rates based on fewer attempts than this are too noisy to act on.
MIN_STABLE_ATTEMPTS = 5


def get_class_label(letter: str) -> str:
    """Return the full label for a score class letter."""
    for label in SCORE_CLASSES:
        if label[0] == letter:
            return label
    raise ValueError(f"unknown score class {letter!r}; the classes are A to E")


def decimal_product(*numbers: float) -> float:
    """Multiply using decimal arithmetic, so 0.2 * 0.7 is 0.14 rather than 0.13999999999999999.

    Classes and ranks use unrounded scores, so floating-point error in a constant can change a
    phone number's class or rank.
    """
    return float(math.prod(Decimal(str(number)) for number in numbers))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def add_months(timestamp: datetime, months: int) -> datetime:
    """Add calendar months, clamping to the last day of the target month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


@dataclass(frozen=True)
class Period:
    """A wall-clock time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def month_of(cls, timestamp: datetime) -> Period:
        """Return the calendar month containing `timestamp`."""
        start = datetime(timestamp.year, timestamp.month, 1)
        return cls(start, add_months(start, 1))

    @classmethod
    def month_before(cls, timestamp: datetime) -> Period:
        """Return the last complete calendar month before `timestamp`."""
        return cls.month_of(add_months(timestamp, -1))

    @property
    def days(self) -> float:
        return (self.end - self.start) / timedelta(days=1)


@dataclass(frozen=True)
class Layer:
    """A layer's share of the final score and the weights of its three components."""

    share: float
    rate: float = 0.6
    recency: float = 0.2
    relief: float = 0.2

    def __post_init__(self) -> None:
        _validate_weights("component weights", self.rate, self.recency, self.relief)


@dataclass(frozen=True)
class Weights:
    """Weights for the phone and client layers of the score."""

    phone: Layer
    client: Layer

    def __post_init__(self) -> None:
        _validate_weights("layer shares", self.phone.share, self.client.share)

    def layer(self, name: str) -> Layer:
        return {"phone": self.phone, "client": self.client}[name]

    def effective(self) -> dict[str, float]:
        """Return the effective weight of each of the six factors in the final score."""
        return {
            f"{component}_{name}": decimal_product(
                layer.share, getattr(layer, component)
            )
            for name, layer in zip(LAYERS, (self.phone, self.client))
            for component in COMPONENTS
        }

    @classmethod
    def from_effective(cls, effective_weights: Mapping[str, float]) -> Weights:
        """Build layered weights from the effective weights of the six factors."""

        def build_layer(name: str) -> Layer:
            weights = [
                float(effective_weights[f"{component}_{name}"])
                for component in COMPONENTS
            ]
            share = sum(weights)
            return (
                Layer(share, *(weight / share for weight in weights))
                if share
                else Layer(0.0)
            )

        return cls(*map(build_layer, LAYERS))


def _validate_weights(name: str, *weights: float) -> None:
    if min(weights) < 0 or not math.isclose(sum(weights), 1, abs_tol=1e-9):
        raise ValueError(f"{name} must be non-negative and sum to 1, got {weights}")


def _validate_thresholds(
    name: str, thresholds: tuple[float, ...], values: tuple
) -> None:
    if len(values) != len(thresholds) + 1 or any(
        high <= low for high, low in pairwise(thresholds)
    ):
        raise ValueError(
            f"{name} must be {len(values) - 1} falling numbers, got {thresholds}"
        )


@dataclass(frozen=True)
class Settings:
    """Run parameters. Create a modified copy with `dataclasses.replace` or `overridden`.

    `as_of` is the reference time for the whole run. It defaults to a fixed timestamp so that a job
    called without settings is reproducible; scheduled runs pass their own. Calls before `since`
    are excluded.

    Limits are inclusive thresholds in descending order. Each factor tuple has one extra entry,
    which applies below the lowest threshold.

    A duplicated right-party code makes each matching call count twice, as it does when the
    configuration is joined to the call log. Set `count_repeated_codes=False` to disable this.
    """

    since: datetime = datetime(2026, 1, 1)
    as_of: datetime = datetime(2026, 7, 31, 12)
    window_days: int = 30
    right_party_field: int = 2126
    count_repeated_codes: bool = True
    weights: Weights = Weights(phone=Layer(0.7), client=Layer(0.3))
    recency_limits: tuple[int, ...] = (60, 30, 14)
    recency_factors: tuple[float, ...] = (1.0, 0.7, 0.5, 0.3)
    phone_fatigue_limits: tuple[int, ...] = (6, 4, 2)
    client_fatigue_limits: tuple[int, ...] = (12, 8, 4)
    fatigue_factors: tuple[float, ...] = (1.0, 0.7, 0.4, 0.0)
    class_limits: tuple[float, ...] = (80, 60, 40, 20)

    def __post_init__(self) -> None:
        if self.since.tzinfo or self.as_of.tzinfo:
            raise ValueError(
                "since and as_of are wall-clock times and take no time zone"
            )
        if self.window_days < 1:
            raise ValueError(f"window_days must be at least 1, got {self.window_days}")
        if not all(
            0 <= factor <= 1
            for factor in (*self.recency_factors, *self.fatigue_factors)
        ):
            raise ValueError("recency and fatigue factors must lie from 0 to 1")
        _validate_thresholds(
            "recency_limits", self.recency_limits, self.recency_factors
        )
        _validate_thresholds(
            "phone_fatigue_limits", self.phone_fatigue_limits, self.fatigue_factors
        )
        _validate_thresholds(
            "client_fatigue_limits", self.client_fatigue_limits, self.fatigue_factors
        )
        _validate_thresholds("class_limits", self.class_limits, SCORE_CLASSES)

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    @property
    def month(self) -> Period:
        """The month of the run. Backtests evaluate earlier scores against its calls."""
        return Period.month_of(self.as_of)

    @property
    def window(self) -> timedelta:
        """The lookback window in which attempts count toward fatigue."""
        return timedelta(days=self.window_days)

    @property
    def relief_factors(self) -> tuple[float, ...]:
        """One minus each fatigue factor."""
        return tuple(float(1 - Decimal(str(factor))) for factor in self.fatigue_factors)

    def fatigue_limits(self, layer: str) -> tuple[int, ...]:
        return {
            "phone": self.phone_fatigue_limits,
            "client": self.client_fatigue_limits,
        }[layer]

    def saturation(self, layer: str) -> int:
        """Return the number of recent attempts at which a layer reaches maximum fatigue."""
        return self.fatigue_limits(layer)[0]

    def without_clock(self) -> Settings:
        """Return a copy with `as_of` reset, for resume checks on tables that don't depend on it."""
        return replace(self, as_of=self.since)

    def overridden(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied from a parsed JSON object."""
        changes = dict(overrides)
        for name, value in overrides.items():
            if name in ("since", "as_of"):
                changes[name] = datetime.fromisoformat(value)
            elif name == "weights":
                changes[name] = Weights(*(Layer(**value[layer]) for layer in LAYERS))
            elif isinstance(value, list):
                changes[name] = tuple(value)
        return replace(self, **changes)


DEFAULTS = Settings()
