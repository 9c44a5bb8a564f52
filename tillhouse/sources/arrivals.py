"""Streaming source for files arriving in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 128 * 2**30


def read_file_stream(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files arriving at `path`, reading each once. Files must be created atomically."""
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # With the default `maxFileAge`, Spark ignores files over a week older than the newest one.
    return reader.load(path, file_format, schema, maxFileAge="36500d")
