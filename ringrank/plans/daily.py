"""End-to-end daily pipelines in which each step reads the persisted output of the previous one."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.operators import changes, queues
from ringrank.operators.groups import with_row_number
from ringrank.operators.scoring import queue_order
from ringrank.plans.common import get_run_output
from ringrank.plans.scoring import contact_scores
from ringrank.settings import CAPACITY_CUTOFFS, DEFAULTS, Settings
from ringrank.sources import extracts, maintained
from ringrank.sources.files import fingerprint_files
from ringrank.sources.outputs import DatePartitionedTable, KeyedTable
from ringrank.sources.scratch import materialize, resolve_output_dir
from ringrank.sources.tables import read_table, get_table_path

PAIR_COLUMNS = (
    "client_id",
    "client_code",
    "phone",
    "phone_rank",
    "score_final",
    "score_class",
)

# Fixed `as_of` for runs that ingest corrections: two weeks later than that of the other jobs.
AFTER_CORRECTIONS = replace(DEFAULTS, as_of=datetime(2026, 8, 15))


def daily_queue_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    top_n: int = 2,
    classes: Sequence[str] = ("A", "B", "C"),
    priority_classes: Sequence[str] = ("A", "B"),
    cutoffs: Mapping[str, int] = CAPACITY_CUTOFFS,
    min_gap: float = 0.30,
    contact_weight: float = 0.5,
    scores_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the call log once and build every dialer and message queue from the persisted scores.

    Scores are written to `<output_dir>/scores`. If `scores_dir` is set, the scores `contact_scores`
    wrote there for the run date are used instead, and the call log is not read. Each queue follows
    the rules of the job with the same name and is published in order to `<output_dir>/<name>`.
    Returns the union of all published queues.
    """
    folder = resolve_output_dir(spark, output_dir)
    if scores_dir:
        scores = get_run_output(spark, scores_dir, settings).read()
    else:
        scores = contact_scores(
            spark, data_dir, settings, output_dir=f"{folder}/scores"
        )
    pairs = scores.select(*PAIR_COLUMNS)
    best_pairs = pairs.filter("phone_rank = 1")
    top_pairs = pairs.filter(F.col("phone_rank") <= top_n)
    gap_pairs = queues.filter_by_score_gap(scores, min_gap).select(*PAIR_COLUMNS, "gap")
    queue_specs = {
        "daily_dialer_feed": (
            top_pairs.filter(queues.is_in_classes(classes)),
            queue_order(),
        ),
        "queue_best_phone": (best_pairs, queue_order()),
        "queue_high_priority": (
            best_pairs.filter(queues.is_in_classes(priority_classes)),
            queue_order(),
        ),
        "queue_top_phones": (top_pairs, ["client_id", "phone_rank"]),
        "phone_gap": (gap_pairs, [F.desc("gap"), "client_id"]),
    }
    queue_dfs = {
        name: with_row_number(df, order, "queue_position")
        for name, (df, order) in queue_specs.items()
    }
    by_capacity = queues.build_capacity_queues(
        best_pairs, cutoffs, keep=["client_code", "phone_rank"]
    )
    queue_dfs["capacity_queues"] = by_capacity.withColumnRenamed(
        "capacity_level", "list_name"
    )
    propensity = queues.get_latest_propensity(
        read_table(spark, data_dir, "product_propensity"), settings
    )
    by_product = queues.build_send_lists(
        best_pairs, propensity, contact_weight, keep=["phone_rank", "score_class"]
    )
    renames = {"product": "list_name", "send_position": "queue_position"}
    queue_dfs["message_priority_queue"] = by_product.withColumnsRenamed(renames)
    published = [
        _publish_queue(df, name, folder, settings) for name, df in queue_dfs.items()
    ]
    return reduce(DataFrame.union, published)


def _publish_queue(
    queue: DataFrame, name: str, folder: str, settings: Settings
) -> DataFrame:
    output = get_run_output(queue.sparkSession, f"{folder}/{name}", settings)
    has_lists = "list_name" in queue.columns
    list_name_expr = "list_name" if has_lists else "string(NULL) AS list_name"
    df = queue.selectExpr(
        f"'{name}' AS queue_name", list_name_expr, "queue_position", *PAIR_COLUMNS
    )
    if has_lists:
        return output.publish_lists(df, "list_name", "queue_position")
    return output.publish(df)


def maintained_log_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = AFTER_CORRECTIONS,
    *,
    top_n: int = 2,
    classes: Sequence[str] = ("A", "B", "C"),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all sources into one persisted call log, score it, and publish the dialer feed.

    `output_dir` contains the `log`, the `quarantine` of invalid extract lines, and the `scores` and
    `feed` for each run date. Returns the scores with each pair's queue position, which is null for
    pairs that are not in the feed.
    """
    folder = resolve_output_dir(spark, output_dir)
    _update_call_log(spark, data_dir, folder)
    scores = contact_scores(
        spark,
        data_dir,
        settings,
        log_dir=f"{folder}/log",
        output_dir=f"{folder}/scores",
    )
    feed = queues.build_dialer_feed(
        scores.filter(F.col("phone_rank") <= top_n), classes
    )
    published = get_run_output(spark, f"{folder}/feed", settings).publish(feed)
    positions = published.select("client_id", "phone_rank", "queue_position")
    joined = scores.join(positions, ["client_id", "phone_rank"], "left")
    return joined.select(*scores.columns, "queue_position")


def _update_call_log(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Ingest the sources whose files have changed since the last commit."""

    def ingest_extract(lines: DataFrame) -> DataFrame:
        parsed = materialize(extracts.parse_lines(lines))
        extracts.quarantine_invalid_lines(
            parsed, KeyedTable(spark, f"{folder}/quarantine", ["line_id"])
        )
        return materialize(
            maintained.versions_from_exports(extracts.get_latest_versions(parsed))
        )

    def ingest_change_feed(feed: DataFrame) -> DataFrame:
        latest = changes.get_latest_changes(changes.filter_valid_changes(feed))
        return materialize(maintained.versions_from_feed(latest))

    log = DatePartitionedTable(spark, f"{folder}/log", "call_date")
    loaders = {
        "call_extract": ingest_extract,
        "call_log": maintained.from_log,
        "call_feed": ingest_change_feed,
    }
    fingerprints = {
        name: fingerprint_files(spark, get_table_path(data_dir, name))
        for name in loaders
    }
    if changed := [
        name
        for name in loaders
        if log.note("stamps", {}).get(name) != fingerprints[name]
    ]:
        batches = [loaders[name](read_table(spark, data_dir, name)) for name in changed]
        maintained.merge_call_versions(log, batches, stamps=fingerprints)
