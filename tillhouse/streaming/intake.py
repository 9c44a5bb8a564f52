"""Streaming ingestion of posted event batches and payment feed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans import feed, ingest
from tillhouse.plans.feed import FeedOptions
from tillhouse.streaming.sink import Sink


def start_event_batch_stream(
    batches: DataFrame, sink: Sink, strict: bool = False
) -> StreamingQuery:
    """Ingest a stream of requests like `ingest_batches`, each exactly once, however late."""
    sink.warehouse.ensure_tables(ingest.SCHEMAS)
    return sink.start(
        "event_batches", batches, partial(ingest.stage_batches, strict=strict)
    )


def start_request_folder_stream(
    folder: str, sink: Sink, strict: bool = False, upload_prefix: str | None = None
) -> StreamingQuery:
    """Poll `folder` for new request files and process them with `ingest_folder`."""
    job = partial(ingest.ingest_folder, folder, sink.warehouse, strict, upload_prefix)
    return sink.start_polling("request_folder", job)


def start_feed_stream(
    files: DataFrame, sink: Sink, options: FeedOptions = FeedOptions()
) -> StreamingQuery:
    """Run `process_files` on each micro-batch of rows with `file_name` and `content`."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        feed.process_files(batch, sink.warehouse, options)

    sink.warehouse.ensure_tables(feed.SCHEMAS)
    return sink.start_idempotent("feed_rows", files, process_batch)


def start_feed_folder_stream(
    folder: str, sink: Sink, options: FeedOptions = FeedOptions()
) -> StreamingQuery:
    """Poll `folder` for new feed files and process them with `process_folder`."""
    job = partial(feed.process_folder, folder, sink.warehouse, options)
    return sink.start_polling("feed_folder", job)
