"""Running a file-stream job until the data present has been processed.

Jobs read a table folder as a stream of files, so a folder that keeps
receiving part files is processed incrementally and a rerun with the same
checkpoint folder resumes where the last run stopped: the source's offsets
and each batch's commit are recorded there, and a batch that started but
did not commit is replayed (the sinks in this package make replays
harmless).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder, file or glob pattern) as a
    stream with a declared schema. ``max_files`` bounds the files taken per
    batch, which bounds a batch's size on a large backlog."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, output_mode: str = "append") -> None:
    """Run ``process(batch, batch_id)`` on every batch of data available
    now, then stop. Progress is kept in ``checkpoint``."""
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
