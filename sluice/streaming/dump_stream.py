"""The record dump read as a stream of lines, in micro-batches, restartable at any batch.

New dump files are picked up as they land (a file stream source over the dump table's folder).
Each micro-batch is normalised exactly as in the batch reader and written to its own
``batch=<id>`` partition of the records and quarantine outputs; a replayed batch after a restart
overwrites its own partition, and the checkpoint keeps the progress, so no line is skipped or
repeated in the final outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import work_path
from sluice.sources.dump import normalize_dump, records_of, rejects_of
from sluice.sources.fs import stream_source

DUMP_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


class DumpStream:
    """The lossless dump reader as a restartable stream over files of dump lines."""

    def __init__(self, spark: SparkSession, source: tuple[str, dict], out: str, files_per_batch: int = 1):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.files_per_batch = files_per_batch

    @property
    def records_path(self) -> str:
        return f"{self.out}/records"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out}/quarantine"

    def lines(self) -> DataFrame:
        return (
            self.spark.readStream.schema(DUMP_SCHEMA)
            .options(**self.source[1])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.source[0])
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Normalise one micro-batch into its own ``batch=<id>`` partition (a replay overwrites it)."""
        norm = normalize_dump(batch).where(F.col("status") != "blank").withColumn("batch", F.lit(batch_id))
        (
            norm.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "status")
            .parquet(f"{self.out}/normalized")
        )

    def run(self, on_batch=None) -> None:
        """Process everything available, then stop. ``on_batch(batch_id)`` runs after each batch."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, batch_id)
            if on_batch is not None:
                on_batch(batch_id)

        query = (
            self.lines()
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{self.out}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _normalized(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/normalized")

    def records(self) -> DataFrame:
        """Accepted records of every processed batch."""
        return records_of(self._normalized())

    def quarantine(self) -> DataFrame:
        """Rejected lines of every processed batch."""
        return rejects_of(self._normalized())


def streaming_dump_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the dump table's files through the lossless reader; return the accepted records."""


    stream = DumpStream(spark, stream_source(spark, folder, "dump_lines"), out or work_path(spark, folder, "dump_stream", uuid.uuid4().hex))
    stream.run()
    return stream.records()
