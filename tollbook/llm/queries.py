"""Queries that run the corpus operators with production parameters on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm import whitening
from tollbook.llm.chats import format_reply_trees, extract_loss_texts, parse_turns
from tollbook.llm.columns import split_words
from tollbook.llm.decontamination import flag_contaminated
from tollbook.llm.exact_duplicates import group_exact_duplicates
from tollbook.llm.language import identify_languages, train_identifier
from tollbook.llm.minhash import Similarity
from tollbook.llm.mixing import mix_sources, compute_sampling_rates
from tollbook.llm.near_duplicates import group_near_duplicates
from tollbook.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from tollbook.llm.personal_data import PII_KINDS, find_personal_data
from tollbook.llm.quality import join_texts_with_labels, score_quality, train_quality
from tollbook.llm.reply_trees import turns_to_reply_trees
from tollbook.llm.substrings import remove_repeated_passages
from tollbook.llm.toxicity import score_toxicity, train_toxicity
from tollbook.llm.urls import (
    ALLOW,
    BLOCK,
    ListRule,
    apply_list_rules,
    classify_urls,
    mine_rules,
)
from tollbook.operators.skew import skew_join

URL_LIST = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages`, `benchmark`, `conversations` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: the fixed third of documents never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out())))
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_LIST`, falling back to rules mined from labelled pages.

    A page that matches no list rule inherits the labels of the document whose ID is in its path,
    and counts as blocked if that document is toxic or low quality. Pages matched by the list are
    excluded from mining, since a rule that only reproduces the list says nothing about other pages.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked")
    )
    doc_id = F.regexp_extract("path", "/([0-9]+)", 1).try_cast("bigint")
    unmatched = apply_list_rules(pages, URL_LIST).filter(F.isnull("rule"))
    examples = skew_join(
        unmatched.withColumn("doc_id", doc_id), labels, ["doc_id"], "inner"
    )
    classified = classify_urls(pages, URL_LIST, mine_rules(examples))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by kind and a digest of the unobfuscated PII spans in each document.

    `spans` lists all spans as `kind:start:end`; `n_disguised` counts the obfuscated ones.
    """

    def serialize_spans(spans_col: str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans_col, format_span), ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    detected = find_personal_data(read_table(spark, data_dir, "documents"))
    return detected.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans("plain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("bigint").alias("n_disguised"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of 5-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Format transcripts and return sizes and digests of their re-parsed turns and loss spans."""
    text = F.col("text")
    parsed = format_reply_trees(turns_to_reply_trees(turns)).withColumns(
        {
            "turns": parse_turns(text),
            "loss": F.array_join(extract_loss_texts(text, F.col("loss_spans")), ""),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(text).cast("bigint").alias("formatted_chars"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalised text."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), with_digests=True
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled corpus of similar size, weighting each source by sqrt(character count)."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the non-holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = train_quality(
        join_texts_with_labels(docs, labels.withColumn("label", F.col("quality")))
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents in which 11 of 13 consecutive tokens match a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def tandem_repeat_digests(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of its runs and collapsed text."""
    collapsed = collapse_periodic_runs(docs).withColumn(
        "top", most_repeated_run(F.col("runs"))
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(split_words(F.col("collapsed")), " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def whitened_components(vectors: DataFrame, n_components: int = 16) -> DataFrame:
    """Whiten integer `embedding` vectors, returning one row per `vec_id` and leading component.

    The model is fitted on the `n` distinct vectors, whose sum is S. `deviation` is the exact
    squared norm of n x - S, or null on 64-bit overflow. `explained` is the component's explained
    variance ratio, and `identity_error` is measured on the whitened vectors.
    """
    groups = whitening.group_vectors(vectors)
    model = whitening.fit_whitening(groups, n_components)
    n = model.moments.weight
    with_deviation = groups.withColumn(
        "deviation", whitening.exact_squared_deviation(groups, n)
    )
    whitened = whitening.whiten_groups(with_deviation, model)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whitening.join_whitened(vectors.select("vec_id", "embedding"), whitened)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(whitening.identity_error(whitened)).alias("identity_error"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = train_toxicity(docs, labels.withColumn("label", F.col("toxic")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
