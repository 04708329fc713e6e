"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pricepact.llm import queries, statements
from tests.llm.corpus import table, words_of
from tests.support import assert_same_rows, rows_of, get_sample_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.001")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.substring_dedup, statements.REPEATED_WORDS_SQL),
        (queries.benchmark_decontamination, statements.CONTAMINATION_SQL),
        (queries.repeated_line_removal, statements.REPEATED_LINES_SQL),
        (queries.jaccard_join, statements.JACCARD_GROUPS_SQL),
    ],
    ids=["words", "benchmark", "lines", "jaccard"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_same_rows(job(spark, folder), pa.table(conn.sql(sql)))


def test_each_stage_drops_expected_injected_documents(spark, folder):
    sample_df = queries.read_table(spark, folder, "documents")
    quality_rows = rows_of(
        corpus_pipeline.drop_low_quality(spark, sample_df, folder), "doc_id", "text"
    )
    clean_words = next(
        words for _, text in quality_rows if len(words := words_of(text)) > 600
    )[::-1]
    benchmark_text = queries.read_table(spark, folder, "benchmark").first()["text"]
    lines = "\n".join(
        " ".join(clean_words[start : start + 30]) for start in (0, 30, 60)
    )
    # Synthetic documents: low quality, duplicated lines, a near duplicate, contaminated and clean.
    injected = {
        9001: " ".join(f"{word}###" for word in clean_words[:80]),
        9002: None,
        9003: lines,
        9004: lines,
        9005: " ".join(clean_words[100:160]) + "\n" + lines,
        9006: " ".join(clean_words[200:400]),
        9007: " ".join(clean_words[205:400]),
        9008: " ".join(clean_words[400:450]) + " " + benchmark_text,
        None: " ".join(clean_words[500:600]),
    }
    docs = sample_df.union(
        table(
            spark, [(*row, None, None, 0) for row in injected.items()], DOCUMENTS_SCHEMA
        )
    )
    docs = docs.withColumns(
        dict.fromkeys(["runs", "statistics", "size", "plan"], lit(0))
    )
    columns = docs.columns
    expected_ids = set(injected)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{9001, 9002}, {9004}, {9007}, {9008}]
    ):
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        expected_ids -= dropped_ids
        assert docs.columns == columns
        assert {doc_id for (doc_id,) in rows_of(docs, "doc_id")} & set(
            injected
        ) == expected_ids
    expected_text = " ".join(clean_words[100:160])
    assert rows_of(docs.filter("doc_id = 9005"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    assert docs.count() > 0.7 * sample_df.count()
    assert corpus_pipeline.mix_sources(spark, docs, folder).columns == [
        *columns,
        "copy",
    ]


@pytest.mark.parametrize("gap", [" ", "\n"], ids=["one line", "two lines"])
def test_deduplicates_paragraph_shared_by_dissimilar_documents(spark, folder, gap):
    # Synthetic documents: two that share only a 60-word paragraph, and that paragraph alone.
    words = [f"word{n}" for n in range(360)]
    paragraph = " ".join(words[:30]) + gap + " ".join(words[30:60])
    intro, prefix, suffix = (
        " ".join(words[start : start + 100]) for start in (60, 160, 260)
    )

    def make_docs(*texts):
        rows = [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
        ]
        return table(spark, rows, DOCUMENTS_SCHEMA)

    docs = make_docs(
        f"{intro}\n{paragraph}", f"{prefix}\n{paragraph}\n{suffix}", paragraph
    )
    for name in ("line_dedup", "jaccard_join"):
        stage = dict(corpus_pipeline.STAGES)[name]
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
    assert rows_of(docs) == rows_of(
        make_docs(f"{intro}\n{paragraph}", f"{prefix}\n{suffix}")
    )


def test_pipeline_handles_empty_inputs(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
