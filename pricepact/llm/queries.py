"""Jobs for the text operators. Each reads full tables from a folder and returns a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    sha2,
    sort_array,
    struct,
    transform,
)

from pricepact.llm import (
    decontamination,
    jaccard,
    language,
    line_dedup,
    mixing,
    quality,
)
from pricepact.llm.chat_layouts import normalize_turns
from pricepact.llm.chat_template import format_chats, extract_span_texts, parse_turns
from pricepact.llm.expressions import eval_once, total_span_length
from pricepact.llm.suffix_array import remove_repeated_bytes
from pricepact.llm.suffix_tree import remove_repeated_words
from pricepact.operators.joins import join_aggregate
from pricepact.session import configure_session

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report removals per document."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        col("size").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        _count("spans").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences and report removals per document."""
    return remove_repeated_words(read_table(spark, folder, "documents")).select(
        "doc_id",
        col("size").alias("n_words"),
        total_span_length("spans").alias("n_removed"),
        _sha256("kept").alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality rules from the labels and report each document's statistics and result."""
    docs = read_table(spark, folder, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    reported_stats = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_base_rule = col("rejected_by").isin(
        [str(rule) for rule in quality.BASE_RULES]
    )
    return quality.assess_quality(docs, rules).select(
        "doc_id",
        *(f"statistics.{name}" for name in reported_stats),
        failed_base_rule.eqNullSafe(True).alias("base_failed"),
        col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs = read_table(spark, folder, "documents")
    hits = decontamination.find_hits(docs, read_table(spark, folder, "benchmark"))
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return decontamination.mark_contamination(docs, hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of three lines or over 50 words from each document."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.delete_runs(
        docs, line_dedup.find_repeated_runs(docs), "runs"
    ).select(
        "doc_id",
        total_span_length("runs").alias("n_removed"),
        _count("runs").alias("n_runs"),
        "text",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's target.

    Copies are reported per input row, even when ids are null or duplicated.
    """
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    keyed_sizes = sizes.withColumn("row", struct("*"))
    # Identical rows are sampled identically, so the highest copy index gives each one's copy count.
    copy_counts = (
        mixing.apply_mix_plan(keyed_sizes, plan)
        .groupBy("row")
        .agg((F.max("copy") + 1).alias("copies"))
    )
    return (
        join_aggregate(keyed_sizes, copy_counts, ["row"], "left")
        .join(plan.withColumnRenamed("source", "planned"), expr("source <=> planned"))
        .withColumn("taken", expr("size * coalesce(copies, 0)"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Format JSON chats (conv_id, record), then parse the output and summarise the result."""
    formatted = col("formatted")
    lines = transform(
        "read", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return (
        format_chats(normalize_turns(records))
        .withColumn("read", eval_once(parse_turns(formatted)))
        .withColumn(
            "loss",
            eval_once(array_join(extract_span_texts(formatted, col("loss_spans")), "")),
        )
        .select(
            "conv_id",
            _count("read").alias("n_turns"),
            _sha256(array_join(lines, "")).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            _sha256("loss").alias("loss_sha256"),
            length(formatted).cast("long").alias("formatted_chars"),
            "layout",
            "formatted",
        )
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a CRF, holding a third of them out of training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train_language_crf(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        _count("segments").alias("n_segments"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by 85% Jaccard similarity on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard.find_near_duplicate_groups(docs, shingle_words=4, similarity=0.85)


def _count(array_col: str) -> Column:
    return array_size(array_col).cast("long")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
