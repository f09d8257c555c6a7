"""Data quality checks for subscriber and quota issues that would fail or distort a billing run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import blank_to_null
from tollbook.operators.skew import skew_join


def audit_subscribers(subscribers: DataFrame) -> DataFrame:
    """Validate the subscriber table and return one row per phone and finding."""
    return _aggregate_findings(
        _count_duplicates(subscribers).withColumn(
            "group_id", F.lit(None).cast("string")
        ),
        "un_data",
        blank_key=_is_blank("phone"),
        no_account=_is_blank("un"),
        no_region=F.zeroifnull(F.length("contract")) < 2,
    )


def audit_quotas(quotas: DataFrame) -> DataFrame:
    """Validate the quota table and return one row per quota key and finding."""
    rows = _count_duplicates(quotas).withColumnRenamed("un", "phone")
    totals = rows.filter(F.col("group_id") == codes.TOTAL_GROUP)
    return _aggregate_findings(
        skew_join(
            rows,
            totals.select("phone", F.lit(True).alias("has_total")).distinct(),
            ["phone"],
        ),
        "quotas",
        blank_key=_is_blank("phone") | _is_blank("group_id"),
        null_field=F.isnull("balance") | F.isnull("on_limit") | F.isnull("off_limit"),
        negative_balance=F.col("balance") < 0,
        no_total=F.isnotnull("phone") & F.isnull("has_total"),
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _is_blank(col_name: str) -> Column:
    return blank_to_null(F.col(col_name)).isNull()


def _aggregate_findings(
    distinct_rows: DataFrame, table: str, **row_checks: Column
) -> DataFrame:
    checks = {
        "repeated": F.max("copies") > 1,
        "conflicting": F.count("*") > 1,
        **{name: F.bool_or(failed) for name, failed in row_checks.items()},
    }
    findings = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        distinct_rows.groupBy("phone", "group_id")
        .agg(findings.alias("findings"), F.sum("copies").alias("row_count"))
        .select(
            F.lit(table).alias("table_name"),
            "phone",
            "group_id",
            F.explode("findings").alias("finding"),
            "row_count",
        )
    )
