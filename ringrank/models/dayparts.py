"""Estimate each client's answer probability per daypart.

Estimates are pooled at three levels. A client's rate is shrunk toward the population rate, then
adjusted by each daypart's overall odds ratio. Finally, the client's observed rate in that daypart
is shrunk toward the adjusted rate. The two prior strengths are tuned by grid search, using the last
month of training calls as a validation set.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs
from ringrank.functions.rates import smoothed_rate
from ringrank.operators.outcomes import filter_known_clients
from ringrank.settings import add_months
from ringrank.sources.scratch import materialize

# Start hour (inclusive) and end hour (exclusive) of each daypart.
DAYPARTS = {
    "morning": (0, 11),
    "midday": (11, 14),
    "afternoon": (14, 17),
    "evening": (17, 24),
}

# Candidate prior strengths, in attempts. The first is the default when there is no validation data.
CLIENT_STRENGTHS = (8, 4, 16)
DAYPART_STRENGTHS = (25, 10, 60, 200)

# Answered and unanswered pseudocounts that keep a rarely dialed daypart's odds ratio near 1.
_TILT_PRIOR = 10


@dataclass(frozen=True)
class _Population:
    """Population prior: the typical client's answer rate and each daypart's odds ratio."""

    rate: float
    tilts: list[float]

    @classmethod
    def of(cls, daypart_counts: DataFrame) -> "_Population":
        def odds_sql(answers: str) -> str:
            return f"((sum({answers}) + {_TILT_PRIOR}) / (sum(calls - {answers}) + {_TILT_PRIOR}))"

        odds_ratio = f"{odds_sql('answered')} / {odds_sql('calls * try_divide(client_answered, client_calls)')}"
        # A client's weight saturates with call volume so a catch-all client can't dominate the prior.
        divisor = f"(client_calls + {CLIENT_STRENGTHS[0]})"
        totals = named_exprs(
            tilt=odds_ratio,
            answered=f"sum(answered / {divisor})",
            calls=f"sum(calls / {divisor})",
        )
        rows = sorted(daypart_counts.groupBy("part").agg(*totals).collect())
        rate = (sum(row.answered for row in rows) + 0.5) / (
            sum(row.calls for row in rows) + 1
        )
        return cls(rate, [row.tilt or 1.0 for row in rows] or [1.0])

    def chance(
        self, client_strength: Column | int, daypart_strength: Column | int
    ) -> Column:
        client_rate = smoothed_rate(self.rate, client_strength)(
            F.col("client_answered"), F.col("client_calls")
        )
        odds = client_rate / (1 - client_rate) * F.get(F.lit(self.tilts), "part")
        return smoothed_rate(odds / (1 + odds), daypart_strength)(
            F.col("answered"), F.col("calls")
        )


def daypart_probabilities(calls: DataFrame, before: datetime) -> DataFrame:
    """Return four rows per client, one per daypart, using only calls earlier than `before`."""
    daypart_counts = materialize(_aggregate_client_dayparts(calls, before))
    probability = _Population.of(daypart_counts).chance(
        *_tune_prior_strengths(daypart_counts)
    )
    rank_window = Window.partitionBy("client_id").orderBy(
        F.desc("answer_probability"), "part"
    )
    return (
        daypart_counts.withColumn("answer_probability", probability)
        .withColumn("daypart", F.get(F.lit(list(DAYPARTS)), "part"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
        .select("client_id", "daypart", "calls", "answer_probability", "is_best")
    )


def _aggregate_client_dayparts(calls: DataFrame, before: datetime) -> DataFrame:
    """Count calls and answers per client, overall and by daypart; `late_` marks the last month."""
    conditions = {
        "calls": "true",
        "answered": "is_answered",
        "late_calls": "is_late",
        "late_answered": "is_late AND is_answered",
    }

    def build_counts(prefix: str, start: int, end: int) -> list[Column]:
        in_range = f"hour >= {start} AND hour < {end}"
        return named_exprs(
            **{
                prefix + n: f"count_if({cond} AND {in_range})"
                for n, cond in conditions.items()
            }
        )

    by_daypart = F.array(
        *(F.struct(*build_counts("", *hours)) for hours in DAYPARTS.values())
    )
    is_last_month = F.col("call_ts") >= timestamp_ntz_lit(add_months(before, -1))
    return (
        filter_known_clients(calls)
        .filter(F.col("call_ts") < timestamp_ntz_lit(before))
        .withColumns({"is_late": is_last_month, "hour": F.hour("call_ts")})
        .groupBy("client_id")
        .agg(*build_counts("client_", 0, 24), by_daypart.alias("parts"))
        .selectExpr("* EXCEPT (parts)", "posexplode(parts) AS (part, counts)")
        .selectExpr("* EXCEPT (counts)", "counts.*")
    )


def _tune_prior_strengths(daypart_counts: DataFrame) -> tuple[int, int]:
    """Fit on earlier calls and return the two strengths that minimize the last month's log loss."""
    train_df = daypart_counts.withColumns(
        {
            f"{level}{count}": F.expr(f"{level}{count} - {level}late_{count}")
            for level in ("", "client_")
            for count in ("calls", "answered")
        }
    )
    param_grid = {
        "client_strength": CLIENT_STRENGTHS,
        "part_strength": DAYPART_STRENGTHS,
    }
    grid_df = train_df.filter("late_calls > 0 AND client_calls > 0")
    for name, candidates in param_grid.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(candidates))))
    losses = (
        grid_df.withColumn(
            "p", _Population.of(train_df).chance(*map(F.col, param_grid))
        )
        .groupBy(*param_grid)
        .agg(
            *named_exprs(
                loss="-sum(late_answered * ln(p) + (late_calls - late_answered) * ln(1 - p))"
            )
        )
        .collect()
    )
    if not losses:
        return CLIENT_STRENGTHS[0], DAYPART_STRENGTHS[0]
    return min((row.loss, row.client_strength, row.part_strength) for row in losses)[1:]
