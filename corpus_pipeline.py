"""From raw documents to a training mix: filter, deduplicate, decontaminate and weight.

Each stage takes (spark, docs, folder), where the folder contains `labels` and `benchmark`. All but
the last preserve the input columns, including extra ones. The first stage drops null, empty and
very short texts; later stages pass them through, and the mixing stage counts them as size 0.
Rows with the same id and text are treated identically, rows with a null id are never near
duplicates, and empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from pricepact.llm import decontamination, jaccard, line_dedup, mixing, quality
from pricepact.llm.expressions import WORD_PATTERN, unique_column_name
from pricepact.llm.queries import SOURCE_WEIGHTS, read_table
from pricepact.session import build_session
from pricepact.sources.scratch import run_with_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules learned from the labels."""
    rules = quality.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    return quality.filter_by_quality(docs, rules)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove runs of lines that occurred earlier, and drop documents left without words as a result.

    A run qualifies if it has at least three lines or over 50 words, so one long paragraph is enough.
    """
    runs_col = unique_column_name(docs, "runs")
    deduped_df = line_dedup.delete_runs(
        docs, line_dedup.find_repeated_runs(docs), runs_col
    )
    is_unchanged = size(runs_col) == 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
    return deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)).drop(
        runs_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard threshold 0.8 on 5-word shingles)."""
    return jaccard.keep_one_per_group(docs, jaccard.find_near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    hits = decontamination.find_hits(docs, read_table(spark, folder, "benchmark"))
    return decontamination.drop_contaminated(docs, hits)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering repeats in `copy`."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix_plan(
        docs,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table; each reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.input).write.parquet(given.output)
