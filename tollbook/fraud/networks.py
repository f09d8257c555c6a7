"""Graph analysis of phones linked by account merges, shared addresses and calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    extract_endpoints,
    is_not_blank,
    is_call,
    is_completed,
    is_outgoing,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.graph import (
    connected_components,
    find_roots,
    find_nearest_sources,
    page_rank,
    propagate_labels,
)
from tollbook.operators.ingest import deduplicate_subscribers
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize

# Matches a hostname or IP address. Anything else means the capture included unrelated log text.
_VALID_ADDRESS_PATTERN = r"\A[A-Za-z0-9.:-]+\z"


def resolve_account_roots(subscribers_df: DataFrame) -> DataFrame:
    """Resolve each phone's root account after merges, flagging those in or leading into a cycle."""
    edges_df = deduplicate_subscribers(subscribers_df).select(
        F.col("phone").alias("node"), F.col("account").alias("parent")
    )
    status = (
        F.when(F.isnotnull("root"), "rooted")
        .when(F.col("in_loop"), "in_loop")
        .otherwise("into_loop")
    )
    return find_roots(edges_df).select(
        F.col("node").alias("phone"),
        "root",
        F.col("depth").cast("int"),
        status.alias("status"),
    )


def find_address_rings(records_df: DataFrame) -> DataFrame:
    """Group originating phones into rings: connected components over shared source addresses.

    Each phone is linked to the lowest phone number using the same address. This yields the same
    components as linking every pair, with at most one edge per (phone, address).
    """
    addresses_df = records_df.filter(is_outgoing() & is_not_blank("un")).select(
        F.col("un").alias("node"),
        extract_endpoints(F.col("log"))["src_ip"].alias("address"),
    )
    addresses_df = materialize(addresses_df.distinct(), "addresses").filter(
        F.col("address").rlike(_VALID_ADDRESS_PATTERN)
    )
    owners_df = addresses_df.groupBy("address").agg(F.min("node").alias("owner"))
    with_owner_df = skew_join(addresses_df, owners_df, ["address"], "inner")
    is_owner = F.col("node") == F.col("owner")
    components_df = connected_components(
        with_owner_df.filter(~is_owner).select(
            F.col("node").alias("src"), F.col("owner").alias("dst")
        )
    )
    phones_df = with_owner_df.groupBy("node").agg(
        F.count_if(is_owner).alias("addresses")
    )
    members_df = materialize(
        skew_join(phones_df, components_df, ["node"]).withColumn(
            "component", F.coalesce("component", "node")
        ),
        "members",
    )
    rings_df = members_df.groupBy("component").agg(
        F.min("node").alias("ring"),
        F.count("*").alias("ring_phones"),
        F.sum("addresses").alias("ring_addresses"),
    )
    return skew_join(members_df, rings_df, ["component"], "inner").select(
        F.col("node").alias("un"), "ring", "ring_phones", "ring_addresses"
    )


def compute_distance_to_fraud(records_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each subscriber's nearest confirmed fraud case and the number of hops to it."""
    nodes_df = _build_subscriber_nodes(records_df)
    fraud_df = labels_df.filter(F.col("is_fraud") == 1).select(
        F.col("phone").alias("node")
    )
    edges_df = _build_contact_edges(records_df, nodes_df, is_outgoing()).drop("weight")
    distances_df = find_nearest_sources(
        edges_df, nodes_df.join(fraud_df, "node", "semi")
    )
    return nodes_df.join(distances_df, "node", "left").select(
        F.col("node").alias("un"), "hops", F.col("source").alias("nearest_case")
    )


def compute_subscriber_pagerank(
    records_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each subscriber's PageRank and in-degree in the graph of completed calls."""
    nodes_df = _build_subscriber_nodes(records_df)
    call_filter = is_call() & is_outgoing() & is_completed()
    edges_df = materialize(
        _build_contact_edges(records_df, nodes_df, call_filter), "contacts"
    )
    in_degrees_df = edges_df.groupBy(F.col("dst").alias("node")).count()
    return (
        page_rank(nodes_df, edges_df, iterations, damping)
        .join(in_degrees_df, "node", "left")
        .select(
            F.col("node").alias("un"), "score", F.zeroifnull("count").alias("callers")
        )
    )


def detect_communities(records_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each subscriber's community and its size, using label propagation."""
    nodes_df = _build_subscriber_nodes(records_df)
    labels_df = propagate_labels(
        nodes_df, _build_contact_edges(records_df, nodes_df, is_outgoing()), iterations
    )
    sizes_df = labels_df.groupBy("label").agg(F.count("*").alias("members"))
    return skew_join(labels_df, sizes_df, ["label"], "inner").select(
        F.col("node").alias("un"), F.col("label").alias("community"), "members"
    )


def _build_subscriber_nodes(records_df: DataFrame) -> DataFrame:
    phones_df = records_df.filter(is_not_blank("un")).select(F.col("un").alias("node"))
    return materialize(phones_df.distinct(), "subscribers")


def _build_contact_edges(
    records_df: DataFrame, nodes_df: DataFrame, condition: Column
) -> DataFrame:
    """Build caller-to-callee edges between distinct subscribers, weighted by record count."""
    contacts_df = deduplicate_records(
        records_df.filter(condition & is_not_blank("un")),
        F.col("un").alias("src"),
        dialled_number(F.col("bn")).alias("dst"),
    )
    edges_df = (
        contacts_df.filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    subscriber_edges_df = skew_join(
        edges_df, nodes_df.select(F.col("node").alias("dst")), ["dst"], "semi"
    )
    return subscriber_edges_df.select(*edges_df.columns)
