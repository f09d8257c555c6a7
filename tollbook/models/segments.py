"""Clustering phones by usage pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import is_not_blank
from tollbook.models.features import usage_aggregates
from tollbook.operators.cleaning import deduplicate_records
from tollbook.sources.scratch import materialize


def cluster_by_usage(
    records: DataFrame, num_clusters: int = 6, min_records: int = 10
) -> DataFrame:
    """Return each active phone's usage and `segment`, using k-means on standardised features."""
    usage_df = materialize(
        deduplicate_records(
            records.filter(is_not_blank("un")), "un", "type", "dir", "starttime"
        )
        .groupBy("un")
        .agg(*usage_aggregates())
        .filter(F.col("records") >= min_records),
        "usage-patterns",
    )
    features = [
        F.col("sms_share"),
        F.col("out_share"),
        F.col("night_share"),
        F.ln("records"),
    ]
    stats = usage_df.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled_features:
        return usage_df.withColumn("segment", F.lit(0))
    features_df = usage_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, predictionCol="segment", maxIter=30, tol=0.01, seed=1
    ).fit(features_df)
    return model.transform(features_df).drop("features")
