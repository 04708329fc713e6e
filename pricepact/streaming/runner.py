"""Run streaming queries that write to their output tables through `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricepact.plans.nightly.tables import NightlyTables, open_tables
from pricepact.sources.extracts import Extracts
from pricepact.sources.scratch import new_scratch_path, temporary_steps


@dataclass(frozen=True)
class StreamJob:
    """Source, output and trigger settings for a streaming query.

    `folder` holds the checkpoint and output tables; restarting with the same folder resumes the
    query. If `every` sets a trigger interval, such as '1 minute', the query keeps running; otherwise
    it stops after processing all available data.
    No job sets a watermark, because late data must never be dropped.
    """

    extracts: Extracts
    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def source(self, name: str) -> DataFrame:
        return self.extracts.stream(name, self.files_per_batch)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def run(
        self, stream_df: DataFrame, handler: Callable[[int, DataFrame], object]
    ) -> None:
        """Run the query, passing each micro-batch's ID and its new or updated rows to `handler`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.extracts.spark):
                handler(batch_id, batch_df)

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def open_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str | None = None,
    **options,
) -> tuple[StreamJob, NightlyTables]:
    """Return a `StreamJob` and its input tables; `output_dir` defaults to a scratch folder."""
    tables = open_tables(spark, data_dir, **options)
    folder = output_dir or new_scratch_path(spark, "stream")
    return StreamJob(tables.extracts, folder, files_per_batch, every), tables
