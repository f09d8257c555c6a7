"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes a session, the previous stage's output, and the input table directory. Its output
is written to the cluster's shared storage and read back, so losing an executor only requires
recomputing tasks from one stage.

Every stage processes texts without truncation, treats null text as empty, passes extra columns
through regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tollbook.llm.decontamination import drop_contaminated
from tollbook.llm.exact_duplicates import drop_exact_duplicates
from tollbook.llm.language import drop_rejected, train_identifier
from tollbook.llm.mixing import mix_sources, compute_sampling_rates
from tollbook.llm.near_duplicates import drop_near_duplicates
from tollbook.llm.queries import read_table
from tollbook.sources.scratch import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`.

    This also drops null and empty texts. Rows with a null `lang` or `doc_id` are classified like
    any other, and duplicate rows are kept or dropped together.
    """
    return drop_rejected(docs, train_identifier(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id.

    Null and empty texts are treated as equal. Duplicate rows are reduced to one, and rows with a
    null id are dropped.
    """
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Texts with no words never match. Rows that share an id are kept or dropped together, and rows
    with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table.

    Empty texts never match, and items with fewer than eight tokens are ignored. Rows that share an
    id are kept or dropped together, and rows with a null id are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Null is treated as a separate source. Duplicate rows get the same number of copies, which tie on
    `shuffle_key` and end up adjacent. Existing `copy_no` and `shuffle_key` columns are overwritten.
    """
    return mix_sources(docs, compute_sampling_rates(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the training mixture."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
