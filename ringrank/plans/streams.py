"""Streaming jobs that incrementally update a stored table as calls arrive.

Each job processes the available input in about `batches` micro-batches, or more if needed to keep
each under `spark.ringrank.maxBatchBytes`, and returns the table stored in `<output_dir>/table`.
Rerunning with the same directory resumes from the last processed batch, and fails if a setting the
table depends on has changed. With `every_seconds`, the job runs continuously and polls for new
files at that interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.operators import scoring, snapshots
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.outcomes import filter_calls_in_scope, classify_calls
from ringrank.plans.common import read_outcomes
from ringrank.settings import DEFAULTS, Settings
from ringrank.sources.files import Location
from ringrank.sources.layout import Layout
from ringrank.sources.outputs import Ledger
from ringrank.sources.scratch import resolve_output_dir
from ringrank.sources.tables import read_table, create_small_df, get_table_path
from ringrank.streaming import counters, followups, pressure, sessions
from ringrank.streaming.arrivals import read_stream
from ringrank.streaming.live import validate_resume_config

BATCHES = 3


class _StreamInputs:
    """The input streams and output directory of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        batches: int,
        every_seconds: float | None,
    ) -> None:
        self._spark, self._data_dir = spark, data_dir
        # The initial backlog is not a useful guide to batch size for a continuously running job.
        self._batches = batches if every_seconds is None else None
        self.folder = resolve_output_dir(spark, output_dir)

    def require_same(self, *basis) -> None:
        validate_resume_config(self._spark, self.folder, basis)

    def table(self, name: str) -> DataFrame:
        return read_stream(
            self._spark, self._data_dir, name, self.folder, self._batches
        )

    def calls(self, settings: Settings) -> DataFrame:
        return filter_calls_in_scope(self.table("call_log"), settings)

    def outcomes(self, settings: Settings) -> DataFrame:
        aux_config = read_table(self._spark, self._data_dir, "aux_config")
        return classify_calls(self.table("call_log"), aux_config, settings)


def stream_call_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each changed call's latest state, handling duplicate and out-of-order changes."""
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    return counters.track_call_states(inputs.table("call_feed"), inputs.folder).run(
        every_seconds
    )


def stream_phone_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track phone metrics for each client-phone pair, evaluated at the fixed `as_of` time."""
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings)
    live_table = counters.track_pair_metrics(
        inputs.outcomes(settings), settings, inputs.folder
    )
    return live_table.run(every_seconds)


def stream_best_phone(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track which number the dialer should try first for each client, as scored at `as_of`."""
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings)
    register = read_table(spark, data_dir, "client_register")
    live_table = counters.best_phones(
        inputs.outcomes(settings), register, settings, inputs.folder
    )
    return live_table.run(every_seconds)


def stream_hourly_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track calls, answers and right-party contacts per campaign and hour, for operations staff."""
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings.without_clock())
    return counters.track_hourly_funnel(inputs.outcomes(settings), inputs.folder).run(
        every_seconds
    )


def stream_hit_rate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each class's daily hit rate in the run's month, and flag days that miss the target.

    Score classes come from a start-of-month snapshot that the first run persists. If the call log
    has no files yet, no snapshot is written and the job immediately returns an empty DataFrame.
    """
    month = settings.month
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings.without_clock(), month)
    client_layout = Layout.by(spark, "client_id")
    opening_classes = Ledger(
        spark, f"{inputs.folder}/opening_classes", layout=client_layout
    )
    if not opening_classes.exists():
        if Location(spark, get_table_path(data_dir, "call_log")).is_empty():
            return create_small_df(spark, [], counters.HIT_RATE_COLUMNS)
        outcomes = read_outcomes(spark, data_dir, settings)
        pairs = snapshots.build_pair_snapshots(outcomes, settings, [month.start.date()])
        opening_classes.append(
            scoring.score_pairs(pairs, settings).select(*PAIR_KEYS, "score_class")
        )
    calls = inputs.outcomes(settings)
    live_table = counters.track_daily_hit_rates(
        calls, opening_classes, month, inputs.folder
    )
    return live_table.run(every_seconds)


def stream_rolling_pressure(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track, for each date, the clients at maximum fatigue who should not be called.

    Returns dates up to the day after the run date. The stored table also covers later dates for
    as long as the calls received so far keep a client saturated.
    """
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings.without_clock())
    live_table = pressure.saturated_clients(
        inputs.calls(settings), settings, inputs.folder
    )
    return live_table.run(every_seconds).filter(
        F.col("run_date") <= settings.run_date + timedelta(days=1)
    )


def stream_saturation_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the calls at which a number reaches maximum fatigue; late data may revise an alert."""
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings.without_clock())
    live_table = pressure.track_saturation_alerts(
        inputs.calls(settings), settings, inputs.folder
    )
    return live_table.run(every_seconds)


def stream_dial_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    gap_minutes: float = 30,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each client's calls; a gap longer than `gap_minutes` ends a session."""
    gap = timedelta(minutes=gap_minutes)
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings.without_clock(), gap)
    return sessions.track_dial_sessions(inputs.calls(settings), gap, inputs.folder).run(
        every_seconds
    )


def stream_message_followup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    within_hours: float = 24,
    batches: int = BATCHES,
    every_seconds: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track calls and answers after each message, to measure whether messages lift answer rates."""
    followup_window = timedelta(hours=within_hours)
    inputs = _StreamInputs(spark, data_dir, output_dir, batches, every_seconds)
    inputs.require_same(settings.without_clock(), followup_window)
    messages = inputs.table("message_log")
    calls = inputs.calls(settings)
    live_table = followups.track_message_followups(
        messages, calls, settings, followup_window, inputs.folder
    )
    return live_table.run(every_seconds)
