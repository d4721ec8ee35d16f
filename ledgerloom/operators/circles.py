"""Graph analysis of friendships and debts between users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from ledgerloom.functions.money import TOTAL, total
from ledgerloom.graph.connected import NODE_KEY, connected_components, with_node_values
from ledgerloom.graph.strong import strongly_connected_components
from ledgerloom.operators.hot_groups import SkewSplit, mergeable_max, mergeable_sum
from ledgerloom.session import materialize

_COMPONENT_KEY = ["layer", "leader"]


def friend_circles(users: DataFrame, friend_feed: DataFrame) -> DataFrame:
    """Assign each user to a circle, i.e. a connected component of the friendship graph."""
    friendships = users.select("ledger_id", "user_id").union(
        friend_feed.select("ledger_id", "friend_id")
    )
    edges = friendships.toDF("src", "dst").withColumn("layer", lit("friends"))
    owners = edges.select(
        col("src").alias("node"), lit(True).alias("is_owner")
    ).distinct()
    components = connected_components(edges)
    return (
        SkewSplit.of(
            components.join(owners, "node", "left"), _COMPONENT_KEY, census=components
        )
        .with_totals(
            circle_id=F.min("node"),
            circle_size=count("*"),
            owner_count=count("is_owner"),
        )
        .rows()
        .select(col("node").alias("user_id"), "circle_id", "circle_size", "owner_count")
    )


def find_debt_cycles(debts: DataFrame) -> DataFrame:
    """Find users in a debt cycle per currency, and what each owes within its ring.

    A ring is a strongly connected component of the debt graph. `debts` is the result of
    `operators.debts.compute_pairwise_debts`.
    """
    edges = _debts_to_edges(debts)
    components = materialize(strongly_connected_components(edges))
    cycle_debts = (
        with_node_values(edges, components, "leader", "src", "dst")
        .filter(col("src_leader") == col("dst_leader"))
        .groupBy(
            "layer", col("src_leader").alias("leader"), col("src").alias("user_id")
        )
        .agg(total("amount").alias("owes_in_ring"))
    )
    return (
        SkewSplit.of(cycle_debts, _COMPONENT_KEY, census=components)
        .with_totals(ring_id=F.min("user_id"), ring_size=count("*"))
        .rows()
        .select(
            col("layer").alias("currency"),
            "user_id",
            "ring_id",
            "ring_size",
            "owes_in_ring",
        )
    )


def compute_settlement_transfers(debts: DataFrame) -> DataFrame:
    """Settle all `debts` with at most n - 1 transfers per component of n unsettled users.

    Within a connected component, net debts and net claims each map to consecutive intervals over
    the same range. Every overlap of a debt interval and a claim interval becomes a transfer from
    debtor to creditor. The intervals come from running sums, so no component has to be processed
    sequentially in a single task.
    """
    edges = _debts_to_edges(debts)
    components = connected_components(edges)
    net_positions = SkewSplit.of(
        _compute_net_positions(edges).join(components, NODE_KEY),
        _COMPONENT_KEY,
        components,
    )
    net = col("net")
    running_totals = net_positions.with_preceding(
        [F.abs(net).desc(), "node"],
        debts_before=mergeable_sum(when(net < 0, -net)),
        claims_before=mergeable_sum(when(net > 0, net)),
    )

    # Each interval start begins an overlap between the most recently started debt and claim
    # intervals. The overlap ends at the earlier of their two ends.
    start = when(net < 0, col("debts_before")).otherwise(col("claims_before"))
    interval = struct((start + F.abs(net)).alias("end"), "node")
    debt = when(net < 0, interval)
    claim = when(net > 0, interval)
    interval_starts = running_totals.with_preceding(
        [start, "node"], debt=mergeable_max(debt), claim=mergeable_max(claim)
    ).rows()
    return (
        interval_starts.withColumns(
            {"debt": coalesce(debt, "debt"), "claim": coalesce(claim, "claim")}
        )
        .select(
            col("layer").alias("currency"),
            col("debt.node").alias("payer_id"),
            col("claim.node").alias("payee_id"),
            (least("debt.end", "claim.end") - start).cast(TOTAL).alias("amount"),
        )
        .dropna()
        .filter(col("amount") > 0)
    )


def _compute_net_positions(edges: DataFrame) -> DataFrame:
    """Return each user's receivables minus payables, excluding zero net positions."""
    payables = edges.select(
        "layer", col("src").alias("node"), (-col("amount")).alias("amount")
    )
    receivables = edges.select("layer", col("dst").alias("node"), "amount")
    net_positions = (
        payables.union(receivables).groupBy(*NODE_KEY).agg(total("amount").alias("net"))
    )
    return net_positions.filter(col("net") != 0)


def _debts_to_edges(debts: DataFrame) -> DataFrame:
    column_mapping = {"currency": "layer", "debtor_id": "src", "creditor_id": "dst"}
    return materialize(debts.withColumnsRenamed(column_mapping))
