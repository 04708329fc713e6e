"""Headerless CSV I/O for uploaded lists, code descriptions and reports."""

from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    format_string,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)

from pricepact.columns import PROJECT
from pricepact.functions.codes import is_non_empty
from pricepact.operators.joins import union_all
from pricepact.session import run_concurrently
from pricepact.sources.filesystem import Location
from pricepact.sources.scans import MAX_TASKS, estimate_task_count
from pricepact.sources.scratch import stored

MAX_FILES_PER_REPORT = 32
ROWS_PER_FILE = 500_000
LINES_PER_FILE = 200_000

# The leading underscore makes Spark skip the index when reading the adjacent CSV files.
_INDEX = "_index"
_INDEX_SCHEMA = f"upload string, {PROJECT} string, first_record long, last_record long"

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
DIALECT = {
    "header": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Skip the hidden checksum files that Hadoop writes on local or mounted disks, which double the
# cost of writing small files. HDFS and object stores are not affected.
RAW_FILESYSTEM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_csv(
    spark: SparkSession, path: str, schema: str, line_sep: str | None = None
) -> DataFrame:
    """Read headerless CSV, allowing multiline quoted values; `line_sep` is auto-detected if unset."""
    reader = spark.read.schema(schema).options(**DIALECT, multiLine=True)
    return reader.csv(path, lineSep=line_sep)


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded list into the string column `line`.

    Uploads are typed by hand, so each line is parsed independently: an unclosed quote cannot
    corrupt later lines, and line endings may be mixed.
    """
    return spark.read.schema("line string").options(**DIALECT).csv(path)


def write_upload_bundles(
    lines: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write (project_id, list_kind, position, line) as single-column CSV to the new directory `root`.

    To avoid small-file overhead, uploads of the same kind are bundled into one file per
    `<root>/upload=<bundle>_<kind>/`, and `<root>/_index` maps record ranges to projects.
    Uploads longer than `lines_per_file` are split across bundles. Empty lines are dropped.
    """
    spark = lines.sparkSession
    if Location(spark, root).exists():
        raise FileExistsError(root)
    lines = stored(lines.filter(is_non_empty("line")))
    num_bundles = max(
        spark.sparkContext.defaultParallelism, ceil(lines.count() / lines_per_file)
    )
    chunk_index = floor(col("position") / lines_per_file)
    bundle_id = pmod(F.hash(PROJECT) + chunk_index, lit(num_bundles))
    bundled_lines = lines.withColumn("upload", concat_ws("_", bundle_id, "list_kind"))
    last_record = F.sum("count").over(Window.partitionBy("upload").orderBy(PROJECT))
    # Write the index first; without it, bundles would be misread as individual uploads.
    (
        bundled_lines.groupBy("upload", PROJECT)
        .count()
        .withColumn("first_record", last_record - col("count") + 1)
        .select("upload", PROJECT, "first_record", last_record.alias("last_record"))
        .write.parquet(f"{root}/{_INDEX}")
    )
    (
        bundled_lines.repartition(min(num_bundles, MAX_TASKS), "upload")
        .sortWithinPartitions("upload", PROJECT, "position")
        .select("upload", "line")
        .write.mode("append")
        .options(
            **DIALECT,
            **RAW_FILESYSTEM_OPTIONS,
            quoteAll=True,
            lineSep="\n",
            maxRecordsPerFile=0,
        )
        .partitionBy("upload")
        .csv(root)
    )


def read_upload_folders(
    spark: SparkSession, root: str, line_sep: str | None = None
) -> DataFrame:
    """Read all uploads in `<root>/upload=<name>_<kind>/` as (project_id, list_kind, line).

    `<name>` is the project ID, unless `root` contains bundles written by `write_upload_bundles`.
    """
    index_path = f"{root}/{_INDEX}"
    is_bundled = Location(spark, index_path).exists()
    records = read_csv(
        spark, root, "line string, upload string", "\n" if is_bundled else line_sep
    )
    if is_bundled:
        lines = _with_projects(
            records, spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
        )
    else:
        project_id = expr("left(upload, length(upload) - instr(reverse(upload), '_'))")
        lines = records.withColumn(PROJECT, project_id)
    return lines.selectExpr(
        PROJECT, "substring_index(upload, '_', -1) AS list_kind", "line"
    )


def _with_projects(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add each bundled record's project ID by joining to the index on its position in the file."""
    # Multiline CSV files are not splittable, so the generated IDs increase in file order.
    numbered_records = records.withColumn(
        "read_order", monotonically_increasing_id()
    ).withColumn(
        "record", row_number().over(Window.partitionBy("upload").orderBy("read_order"))
    )
    exploded_index = index.withColumn(
        "record", explode(sequence("first_record", "last_record"))
    )
    # An extra or missing record would assign subsequent records to the wrong projects.
    is_unmatched = col("read_order").isNull() | col("first_record").isNull()
    mismatch_error = raise_error(
        format_string("upload=%s does not match its index", "upload")
    )
    line = when(is_unmatched, mismatch_error).otherwise(col("line"))
    return numbered_records.join(
        exploded_index, ["upload", "record"], "full"
    ).withColumn("line", line)


def with_text_files(
    code_texts: DataFrame,
    files: Mapping[str, str],
    columns: Sequence[str] = ("code", "description"),
) -> DataFrame:
    """Override the code descriptions of each kind in `files` (`{kind: path}`) from two-column CSV."""
    if not files:
        return code_texts
    schema = ", ".join(f"{column} string" for column in columns)
    overrides = (
        read_csv(code_texts.sparkSession, path, schema).withColumn("kind", lit(kind))
        for kind, path in files.items()
    )
    return union_all([code_texts.filter(~col("kind").isin(*files)), *overrides])


def with_lookup_files(code_texts: DataFrame, files: Mapping[str, str]) -> DataFrame:
    """Apply `with_text_files` to web form pick lists, whose column order is (description, code)."""
    return with_text_files(code_texts, files, ("description", "code"))


def write_reports(
    df: DataFrame,
    projects: DataFrame,
    root: str,
    report_name: str,
    rows_per_file: int = ROWS_PER_FILE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Write each project's rows to `<root>/report=<project_id>_<report_name>/` in one batch.

    Only these partitions are overwritten. Large reports are split across several tasks and files.
    A project with no rows gets an empty file, so no stale output remains from an earlier run.
    Returns each project's `row_count`. Pass precomputed `counts` to avoid materializing `df`.
    """
    if counts is None:
        df = stored(df)
        counts = df.groupBy(PROJECT).agg(count("*").alias("row_count"))
    counts = stored(counts)
    if not counts.join(projects, PROJECT, "left_anti").isEmpty():
        df = df.join(projects, PROJECT, "left_semi").select(*df.columns)
    counts = stored(projects.join(counts, PROJECT, "left").fillna({"row_count": 0}))
    # Broadcast counts for just the few multi-file reports, so the rows are shuffled only once.
    large_reports = broadcast(counts.filter(col("row_count") > rows_per_file))
    num_files = least(
        F.ceil(col("row_count") / rows_per_file), lit(MAX_FILES_PER_REPORT)
    )
    salt = when(col("row_count").isNotNull(), pmod(xxhash64(*df.columns), num_files))
    # Write cost depends on file count rather than size, so AQE must not coalesce these partitions.
    total_rows = counts.agg(F.sum("row_count")).first()[0] or 0
    num_partitions = max(
        estimate_task_count(df),
        MAX_FILES_PER_REPORT,
        min(total_rows // ROWS_PER_FILE, MAX_TASKS),
    )
    repartitioned_df = (
        df.join(large_reports, PROJECT, "left")
        .repartition(num_partitions, PROJECT, salt)
        .select(df.columns)
    )
    empty_reports = counts.filter("row_count = 0").repartition(
        estimate_task_count(counts), PROJECT
    )
    # The CSV writer skips a row that consists of a single null, which produces an empty file.
    placeholder_df = empty_reports.selectExpr(PROJECT, "string(NULL) AS nothing")

    def overwrite_partitions(output_df: DataFrame) -> None:
        (
            output_df.withColumn("report", concat(PROJECT, lit(f"_{report_name}")))
            .drop(PROJECT)
            .write.mode("overwrite")
            .options(**DIALECT, **RAW_FILESYSTEM_OPTIONS)
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
            .partitionBy("report")
            .csv(root, compression="none")
        )

    run_concurrently(
        df.sparkSession,
        partial(overwrite_partitions, repartitioned_df),
        partial(overwrite_partitions, placeholder_df),
    )
    return counts
