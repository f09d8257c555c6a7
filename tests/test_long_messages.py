"""Check that messages with very many segments are rated correctly across multiple tasks."""

from pyspark.sql import functions as F

from tests.builders import make_pending_sms, quota
from tests.comparing import assert_matches_sql
from tollbook.operators import rating
from tollbook.plans import queries


def test_segment_chunking_does_not_change_rating(spark, awkward, monkeypatch):
    monkeypatch.setattr(rating, "_STRETCH", 2)
    assert_matches_sql(
        queries.rate_sms_segments(spark, awkward), awkward, "rate_sms_segments"
    )


def test_hundred_million_segments_are_distributed_across_partitions(spark, source_of):
    segments = 10**8
    quotas = [quota("100", "TOTAL", 70_000), quota("100", "OTHER", 65_537)]
    folder = source_of(
        cdr_pool=[make_pending_sms(1, segments), make_pending_sms(2)], quotas=quotas
    ).folder
    partition_stats = (
        queries.rate_sms_segments(spark, folder)
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*"),
            F.sum("segment"),
            F.count_if("within_total"),
            F.count_if("within_group"),
        )
        .collect()
    )
    _, *totals = map(sum, zip(*partition_stats))
    assert totals == [segments + 1, segments * (segments + 1) // 2 + 1, 70_000, 65_537]
    assert max(row[1] for row in partition_stats) < segments / 5


def test_segment_numbering_reaches_max_int32(spark, monkeypatch):
    message_df = spark.sql(f"SELECT 1L id, {2**31 - 1}L segments")
    original_repartition = type(message_df).repartition

    def repartition_last_chunk(df, *args):
        """Shuffle only the last chunk to avoid generating two billion rows."""
        return original_repartition(df.filter("segment > 2147400000"), *args)

    monkeypatch.setattr(type(message_df), "repartition", repartition_last_chunk)
    stats_df = rating.explode_segments(message_df).agg(F.count("*"), F.max("segment"))
    assert stats_df.first() == (2**16 - 1, 2**31 - 1)
