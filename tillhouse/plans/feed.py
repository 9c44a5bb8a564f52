"""Payment feed processing: parse files, store their records, route them and log a job for each.

Files are identified by name. One transaction opens jobs as `processing`, and a second finishes them
and stores the records and routed files. If a run stops in between, its jobs stay open and the next
run finishes them under the same ids. Input files are left in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.payments import latest_transactions
from tillhouse.functions.clock import timestamp_literal, now
from tillhouse.operators import feed
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import written, materialize_with_metrics
from tillhouse.sources.text_files import list_files, with_contents
from tillhouse.sources.warehouse import (
    Transaction,
    ConcurrentWriteError,
    Snapshot,
    Warehouse,
)

JOBS = "feed_jobs"
RECORDS = "feed_records"
OK_FILES = "feed_ok"
ERROR_FILES = "feed_error"
TRANSACTIONS = "feed_transactions"

_PAYMENT_SCHEMA = (
    "transaction_id string, customer string, amount decimal(10,2), status string, "
    "transaction_time timestamp_ntz, file_name string"
)
SCHEMAS = {
    JOBS: feed.JOB_SCHEMA,
    RECORDS: f"{_PAYMENT_SCHEMA}, record_no int",
    OK_FILES: "file_name string, content binary",
    ERROR_FILES: "file_name string, content binary",
}
_CONTENT_AS_TEXT = "try_validate_utf8(string(content)) AS content"
_JOBS_OPENED_MARKER = "feed jobs opened"


@dataclass(frozen=True)
class FeedOptions:
    """Options for job labels and routing destinations, which default to the warehouse folder.

    `site_name` is the default for files without one. `escaped_names` supports senders that
    URL-encode file names to work around file system restrictions. Files whose names start with
    `upload_prefix` are still being written and are skipped until they are renamed.
    """

    ok_folder: str | None = None
    error_folder: str | None = None
    reverse: bool = False
    site_name: str | None = None
    escaped_names: bool = False
    upload_prefix: str | None = None


def process_folder(
    folder: str, warehouse: Warehouse, options: FeedOptions = FeedOptions()
) -> int:
    """Process the files in `folder` that have no finished job and return their count.

    Only those files are read. Each is copied byte for byte to its destination, regardless of its
    name. Non-UTF-8 and unreadable files produce no records; unreadable files have null content.
    """

    def load_contents(pending: DataFrame) -> DataFrame:
        return written(with_contents(pending, folder))

    file_name = F.url_decode("name") if options.escaped_names else F.col("name")
    files = list_files(warehouse.spark, folder, options.upload_prefix)
    return _process_pending_files(
        files.select("name", file_name.alias("file_name")),
        load_contents,
        warehouse,
        options,
    )


def process_files(
    files: DataFrame, warehouse: Warehouse, options: FeedOptions = FeedOptions()
) -> int:
    """Process the (`file_name`, `content`) rows with no finished job and return the file count."""
    columns = [
        name for name in ("file_name", "site_name", "content") if name in files.columns
    ]
    deduplicated = files.select(columns).dropDuplicates(["file_name"])
    return _process_pending_files(
        deduplicated, lambda pending: pending, warehouse, options
    )


def _process_pending_files(
    files: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    options: FeedOptions,
) -> int:
    warehouse.ensure_tables(SCHEMAS)
    if "site_name" not in files.columns:
        files = files.withColumn("site_name", F.lit(options.site_name).cast("string"))
    with warehouse.change() as open_change:
        pending, counts = materialize_with_metrics(
            _filter_unfinished_files(files, open_change),
            files=F.count("*"),
            new=F.count_if(F.isnull("job_id")),
        )
        if not counts["files"]:
            return 0
        jobs, contents = run_concurrently(
            open_change.spark,
            [
                partial(
                    _open_jobs, pending, counts["new"], open_change, options.reverse
                ),
                partial(load_contents, pending),
            ],
        )
    with warehouse.change() as finish_change:
        if finish_change.version(JOBS) != open_change.version(JOBS):
            raise ConcurrentWriteError("another run is processing the same feed")
        _finish_jobs(
            contents.select("file_name", "content"), jobs, finish_change, options
        )
    return counts["files"]


def _filter_unfinished_files(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return files without a finished job, with the `job_id` of their open job, if any."""
    job_log = snapshot.read(JOBS).selectExpr(
        "file AS file_name", "job_id", "input_processor.status"
    )
    jobs = (
        prune_to_batch_keys(job_log, files, ["file_name"])
        .groupBy("file_name", "job_id")
        .agg(F.expr("bool_or(status != 'processing') AS finished"))
    )
    return (
        files.join(jobs, "file_name", "left")
        .filter("finished IS NOT TRUE")
        .drop("finished")
    )


def _open_jobs(
    pending: DataFrame, new: int, change: Transaction, reverse: bool
) -> DataFrame:
    """Open jobs for files without one; `new` is the number of such files.

    Returns all pending files with `job_id` and `start_time`.
    """
    started = pending.select(
        "file_name", "site_name", "job_id", timestamp_literal(now()).alias("start_time")
    )
    prior_job_count = change.mark(_JOBS_OPENED_MARKER, 0)
    new_files = started.filter("job_id IS NULL").drop("job_id")
    new_jobs = feed.with_job_ids(new_files, prior_job_count + 1, reverse)
    change.append(JOBS, feed.build_open_job_records(new_jobs))
    change.set_mark(_JOBS_OPENED_MARKER, prior_job_count + new)
    return new_jobs.unionByName(started.filter("job_id IS NOT NULL"))


def _finish_jobs(
    files: DataFrame, jobs: DataFrame, change: Transaction, options: FeedOptions
) -> None:
    parsed = written(feed.parse_files(files.selectExpr("file_name", _CONTENT_AS_TEXT)))
    totals = written(feed.aggregate_file_totals(parsed).join(jobs, "file_name"))
    failed_files = (
        feed.with_routing(totals).filter("outcome = 'error'").select("file_name")
    )
    finished_jobs = feed.build_job_records(
        totals.withColumn("end_time", timestamp_literal(now()))
    )
    appends = [
        (RECORDS, parsed.filter("is_good"), None),
        (
            OK_FILES,
            files.join(failed_files, "file_name", "left_anti"),
            options.ok_folder,
        ),
        (
            ERROR_FILES,
            files.join(failed_files, "file_name", "left_semi"),
            options.error_folder,
        ),
        (JOBS, finished_jobs, None),
    ]
    run_concurrently(change.spark, (partial(change.append, *args) for args in appends))


def read_routed_files(snapshot: Snapshot) -> DataFrame:
    """Read each routed file's name and binary content, with its destination as `outcome`."""
    ok_files = snapshot.read(OK_FILES).withColumn("outcome", F.lit("ok"))
    return ok_files.union(
        snapshot.read(ERROR_FILES).withColumn("outcome", F.lit("error"))
    )


def list_archived_files(routed: DataFrame) -> DataFrame:
    """List each routed file with its outcome, size and SHA-256 checksum."""
    return routed.selectExpr(
        "file_name",
        "outcome",
        "bigint(length(content)) AS byte_count",
        "sha2(content, 256) AS checksum",
    )


def get_latest_jobs(snapshot: Snapshot) -> DataFrame:
    """Return the latest record for each job."""
    latest_expr = "max_by(struct(*), input_processor.status != 'processing')"
    return (
        snapshot.read(JOBS)
        .groupBy("job_id")
        .agg(F.expr(latest_expr).alias("job"))
        .select("job.*")
    )


def build_job_report(snapshot: Snapshot) -> DataFrame:
    """Build one flattened row per job with its file, routing outcome, status and totals."""
    destinations = read_routed_files(snapshot).drop("content")
    return (
        get_latest_jobs(snapshot)
        .join(destinations, F.expr("file = file_name"), "left")
        .selectExpr(
            "file AS file_name",
            "job_id",
            "outcome",
            "input_processor.status",
            "input_processor.summary.totals.*",
        )
    )


def audit_jobs(snapshot: Snapshot) -> DataFrame:
    """Return each job with its file's row count in the records table as `records_stored`."""
    record_counts = snapshot.read(RECORDS).groupBy("file_name").count()
    jobs = build_job_report(snapshot).join(record_counts, "file_name", "left")
    return jobs.selectExpr(
        "file_name",
        "job_id",
        "status",
        "raw_lines",
        "coalesce(count, 0) AS records_stored",
    )


def read_processed_files(snapshot: Snapshot) -> DataFrame:
    """Read each file's site, timestamps and content in the schema the payment reports expect."""
    jobs = get_latest_jobs(snapshot).selectExpr(
        "file AS file_name", "input_processor.*"
    )
    contents = read_routed_files(snapshot).selectExpr("file_name", _CONTENT_AS_TEXT)
    return jobs.join(contents, "file_name", "left").select(
        "file_name", "site_name", "start_time", "end_time", "content"
    )


def write_latest_transactions(records: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `feed_transactions` with the latest row per payment from the valid `records`."""
    with warehouse.change() as change:
        change.create(TRANSACTIONS, f"{_PAYMENT_SCHEMA}, times_seen bigint")
        change.append(TRANSACTIONS, latest_transactions(records))
