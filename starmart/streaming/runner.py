"""Starting a file-source stream with a checkpoint and a micro-batch function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.session import configure


def file_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``source`` (a folder or a glob), with a declared schema."""
    configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str,
                output_mode: str = "append", available_now: bool = True,
                processing_time: str | None = None):
    """Run ``process(batch, batch_id)`` on each micro-batch.

    With ``available_now`` the stream processes everything present and stops
    (the call waits for it); otherwise it keeps running every
    ``processing_time`` and the running query is returned.  Progress lives in
    ``checkpoint_dir``; a restart resumes after the last committed batch and a
    batch that was cut short is replayed with the same id.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
