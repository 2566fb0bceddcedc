"""Shared pieces of the streaming jobs: sources, runs and batch-keyed sinks.

A table arrives as Parquet files.  ``table_stream`` reads a table's files as
a stream with the table's declared schema: when the table is a folder, every
file added to it is new input; when it is a single ``<table>.parquet`` file
beside others, the folder is watched with a file-name filter.

Sinks written from ``foreachBatch`` are keyed by the micro-batch id
(``.../batch_id=<n>``) and overwritten as a whole, so when Spark replays a
batch after a stop, its output replaces the partial one instead of adding to
it.  Together with the checkpoint that records which files and batches are
done, a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.sources.schema import spec
from stockroom.sources.tables import _hadoop_path, path_exists, table_path


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of ``table`` below ``source_dir`` as a stream, with the declared schema."""
    path = table_path(source_dir, table)
    fs, p = _hadoop_path(spark, path)
    reader = spark.readStream.schema(spec(table).schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").load(source_dir)


def run_to_end(stream: DataFrame, checkpoint: str,
               handler: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<n>``, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """All batches written to ``folder`` (only those with id below ``before`` if given)."""
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(folder)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from its latest batch (a changelog compacted on read)."""
    last = df.groupBy(*key).agg(F.max("batch_id").alias("_last"))
    cond = [df[k].eqNullSafe(last[k]) for k in key] + [df["batch_id"] == last["_last"]]
    joined = df.join(last, cond, "left_semi")
    return joined
