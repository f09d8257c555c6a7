import random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import generate_text, table, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write clean documents (IDs 0-199) plus rows the stages should drop; return the directory."""
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 100) for _ in range(199)] + [
        generate_text(rng, 50_000)
    ]
    rows = [
        (n, text, "aa", "web" if n % 10 else None, None)
        for n, text in enumerate(clean_texts)
    ]
    texts_to_drop = {
        200: None,
        201: "",
        202: generate_text(rng, 100, "жи ло пра ст"),
        -203: clean_texts[1].upper(),
        204: clean_texts[2] + " kato",
        205: f"{generate_text(rng, 50)} {benchmark_text}",
        None: generate_text(rng, 100),
    }
    rows += [
        (doc_id, text, None, "web", 0) for doc_id, text in texts_to_drop.items()
    ] + [rows[3]]
    add_conflicting_columns(table(spark, rows, SCHEMA), "score").write.parquet(
        f"{path}/documents.parquet"
    )
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = []
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
        docs = output_df
    assert dropped_ids == [{200, 201, 202}, {-203, 3, None}, {204}, {205}]
    mixture = STAGES[-1][1](spark, docs, folder).collect()
    assert (
        sorted(run(spark, folder).collect(), key=lambda row: row.shuffle_key) == mixture
    )
    assert (
        any(row.copy_no for row in mixture)
        and len({row.doc_id for row in mixture}) < 200
    )


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_each_stage_handles_raw_and_empty_input(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert len(stage(spark, docs, folder).collect()) > 150
    assert stage(spark, docs.limit(0), folder).collect() == []
