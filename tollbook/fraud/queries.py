"""Named queries for fraud and graph analysis over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tollbook.fraud import networks, profiles, signals
from tollbook.settings import PERIOD_START
from tollbook.sources.tables import read_table, read_tables


def simultaneous_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls placed while the same phone had an active call from another address."""
    return signals.find_concurrent_calls(read_table(spark, data_dir, "cdr"))


def usage_spikes(
    spark: SparkSession, data_dir: str, since: datetime = PERIOD_START
) -> DataFrame:
    """Find phones whose daily outgoing traffic exceeds three times their trailing average."""
    return signals.detect_daily_spikes(read_table(spark, data_dir, "cdr"), since.date())


def account_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each phone's root account after any number of merges, flagging cycles."""
    return networks.resolve_account_roots(read_table(spark, data_dir, "un_data"))


def shared_address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of phones linked directly or transitively by shared source addresses."""
    return networks.find_address_rings(read_table(spark, data_dir, "cdr"))


def fraud_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the call graph hops from each subscriber to the nearest confirmed fraud case."""
    return networks.compute_distance_to_fraud(
        *read_tables(spark, data_dir, "cdr", "fraud_labels")
    )


def subscriber_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's PageRank in the graph of completed calls between subscribers."""
    return networks.compute_subscriber_pagerank(read_table(spark, data_dir, "cdr"))


def calling_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of subscribers who mostly call and text each other."""
    return networks.detect_communities(read_table(spark, data_dir, "cdr"))


def similar_calling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone pairs whose sets of dialled numbers have a Jaccard similarity of at least 0.5."""
    return profiles.find_similar_profiles(read_table(spark, data_dir, "cdr"))
