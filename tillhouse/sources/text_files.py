"""Read the files in an input folder as one row each, with raw bytes and any file name.

Spark's file sources skip names that begin with `.` or `_`, return no row for an empty file, and
fail the whole read on one unreadable file. Tasks therefore list and open the files through Arrow,
which also lets a job select the files to read with a join on file name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.scratch import written

_CHUNK_SIZE_BYTES = 32 << 20


def list_files(
    spark: SparkSession, folder: str, upload_prefix: str | None = None
) -> DataFrame:
    """Return `name`, `size` and `modified` (UTC) for each regular file directly in `folder`.

    A missing folder returns no rows. Files whose names begin with `upload_prefix` are still being
    written, so they are skipped until a later run.
    """
    uri = _to_arrow_uri(spark, folder)

    def list_folder(_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        names, sizes, mtimes_us = [], [], []
        for entry in fs.get_file_info(FileSelector(path, allow_not_found=True)):
            if entry.is_file:
                try:
                    names.append(entry.base_name)
                except UnicodeDecodeError as error:
                    names.append(error.object.decode(errors="backslashreplace"))
                sizes.append(entry.size)
                mtimes_us.append(entry.mtime_ns // 1000)
        if names:
            modified = pa.array(mtimes_us, pa.timestamp("us"))
            yield pa.record_batch({"name": names, "size": sizes, "modified": modified})

    schema = "name string, size bigint, modified timestamp_ntz"
    files = written(spark.range(1, numPartitions=1).mapInArrow(list_folder, schema))
    return (
        files.filter(~F.col("name").startswith(upload_prefix))
        if upload_prefix
        else files
    )


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add a binary `content` column to the output of `list_files`, null for unreadable files."""
    spark = files.sparkSession
    uri = _to_arrow_uri(spark, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)

        def read_file(name: str) -> bytes | None:
            with suppress(OSError), fs.open_input_file(f"{path}/{name}") as file:
                return file.read()
            return None

        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), 1):
                contents.append(read_file(name))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _CHUNK_SIZE_BYTES or end == len(batch):
                    chunk = batch[end - len(contents) : end]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned = files.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "name"
    )
    return repartitioned.mapInArrow(
        read_contents, f"{files.schema.toDDL()}, content binary"
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, _, rest = str(HadoopPath(spark, folder)).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
