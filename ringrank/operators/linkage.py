"""Group clients that are transitively linked by shared phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.phones import is_dialable
from ringrank.operators.components import connected_components
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.sources.scratch import materialize


def client_groups(pairs: DataFrame) -> DataFrame:
    """Return each client with its group's ID, client count and 30-day attempt count."""
    pairs = materialize(pairs.select(*PAIR_KEYS, "attempts_30d_phone"))
    # Link clients that share a phone to the smallest of their IDs, so each needs only one edge.
    edges = (
        GroupedRows.of(pairs.filter(is_dialable("phone")).select(*PAIR_KEYS), ["phone"])
        .with_totals(first_client=(F.min, "client_id"))
        .rows()
        .select("client_id", "first_client")
    )
    clients = (
        pairs.groupBy("client_id")
        .agg(F.sum("attempts_30d_phone").alias("attempts"))
        .join(
            connected_components(edges).toDF("client_id", "component"),
            "client_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "client_id"))
    )
    aggregates = {
        "group_id": (F.min, "client_id"),
        "group_clients": (F.sum, F.lit(1)),
        "group_attempts_30d": (F.sum, "attempts"),
    }
    groups = GroupedRows.of(materialize(clients), ["component"]).with_totals(
        **aggregates
    )
    return groups.rows().select("client_id", *aggregates)
