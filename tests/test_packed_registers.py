"""The client register is broadcast only if it is small in memory. All test data is synthetic."""

import pytest

from ringrank import DEFAULTS
from ringrank.operators import metrics, scoring
from ringrank.operators.lookups import BROADCAST_BYTES_CONF_KEY
from ringrank.plans import queues_sql, scoring_sql
from ringrank.plans.catalog import JOBS
from ringrank.plans.common import read_outcomes
from ringrank.sources.tables import read_table
from tests.support import assert_same_rows, call, run_sql, spark_settings, write_tables

NUM_CLIENTS = 5_000
BROADCAST_LIMIT_BYTES = 200_000
LOW_BROADCAST_CONF = {
    BROADCAST_BYTES_CONF_KEY: str(BROADCAST_LIMIT_BYTES),
    "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
}
QUEUES = {
    "queue_best_phone": queues_sql.QUEUE_BEST_PHONE,
    "queue_high_priority": queues_sql.QUEUE_HIGH_PRIORITY,
    "queue_top_phones": queues_sql.QUEUE_TOP_PHONES,
}


@pytest.fixture(scope="module")
def packed(tmp_path_factory) -> str:
    """Write inputs whose register is below the broadcast limit on disk but above it in memory."""
    calls = [
        call(connected=int(n % 5 > 0), client_id=n % 20, phone=str(n % 3))
        for n in range(200)
    ]
    register = [{"client_id": n, "client_code": f"C{n}"} for n in range(1, NUM_CLIENTS)]
    data_dir = tmp_path_factory.mktemp("packed")
    write_tables(data_dir, call_log=calls, client_register=register)
    assert (data_dir / "client_register.parquet").stat().st_size < BROADCAST_LIMIT_BYTES
    return str(data_dir)


def _has_broadcast_exchange(df, capsys) -> bool:
    df.explain()
    return "BroadcastExchange" in capsys.readouterr().out


@pytest.mark.parametrize("name", QUEUES)
def test_queue_does_not_broadcast_large_register(spark, packed, capsys, name):
    with spark_settings(spark, LOW_BROADCAST_CONF):
        queue_df = JOBS[name](spark, packed)
        actual = queue_df.toArrow()
        assert actual.num_rows and not _has_broadcast_exchange(queue_df, capsys)
    assert_same_rows(actual, run_sql(packed, QUEUES[name]))


def test_small_register_is_broadcast(spark, packed, capsys):
    assert _has_broadcast_exchange(JOBS["queue_high_priority"](spark, packed), capsys)


def test_scored_table_does_not_broadcast_large_register(spark, packed, capsys):
    pairs_df = metrics.pair_metrics(read_outcomes(spark, packed, DEFAULTS), DEFAULTS)
    with spark_settings(spark, LOW_BROADCAST_CONF):
        scored_df = scoring.build_scored_table(
            pairs_df, read_table(spark, packed, "client_register"), DEFAULTS
        )
        actual = scored_df.toArrow()
        assert not _has_broadcast_exchange(scored_df, capsys)
    assert_same_rows(actual, run_sql(packed, scoring_sql.CONTACT_SCORES))


def test_client_code_lookup_handles_skew_without_broadcast(
    spark, awkward, crowded, no_broadcasts
):
    expected = run_sql(awkward, scoring_sql.CONTACT_SCORES)
    assert_same_rows(JOBS["contact_scores"](spark, awkward), expected)
