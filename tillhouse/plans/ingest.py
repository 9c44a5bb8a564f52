"""Ingestion of posted JSON event batches into the event log.

A single transaction stores the new events, the rejected elements and the response to each request.
Ingestion is idempotent: processed requests are skipped, so reruns and retries write no duplicates.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import now
from tillhouse.operators.integrity import with_generated_ids
from tillhouse.operators.payloads import explode_batches, validate_payloads
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.operators.skew import skew_join
from tillhouse.operators.validation import Rule, error_messages
from tillhouse.schema import EVENT_DEDUP_KEYS, EVENTS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import checkpoint, checkpoint_with_metrics, written
from tillhouse.sources.text_files import list_files, with_contents
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse

REQUESTS = "ingest_requests"
RECEIPTS = "ingest_receipts"
REJECTIONS = "ingest_rejections"

SCHEMAS = {
    REQUESTS: (
        "batch_id bigint, received_at timestamp_ntz, status_code int, inserted bigint, "
        "rejected bigint, rejected_indexes array<int>, reason string"
    ),
    RECEIPTS: "batch_id bigint, element_index int, event_id bigint, created_at timestamp_ntz",
    REJECTIONS: "batch_id bigint, element_index int, event string, errors array<string>",
}

ROLLED_BACK = "Rolled back: an event names an unknown user or product"

_ARRIVAL_ORDER = ("received_at", "batch_id", "element_index")
_MAX_EVENT_ID_MARKER = "highest event id"


def ingest_batches(
    batches: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Ingest rows of `batch_id`, `received_at` and `body` and return the response to each request.

    `status_code` is 201 if every event was stored, 207 if some were rejected and 400 if the body
    was rejected. An event with an unknown user or product is rejected individually; with `strict`,
    its whole request is rolled back with status 500.
    """
    warehouse.ensure_tables(SCHEMAS)
    with warehouse.change() as change:
        stage_batches(batches, change, strict)
    return warehouse.read(REQUESTS).join(batches, "batch_id", "left_semi")


def ingest_folder(
    folder: str,
    warehouse: Warehouse,
    strict: bool = False,
    upload_prefix: str | None = None,
) -> None:
    """Ingest a folder with one request body per file, reading only unprocessed files.

    A file named `<number>.json` uses that number as its batch id; others use a hash of their name.
    Empty, unreadable and non-UTF-8 files get status 400.
    """
    batch_id_expr = (
        r"try_cast(regexp_extract(name, r'^(0|[1-9]\d*)\.json\z') AS bigint)"
    )
    files = list_files(warehouse.spark, folder, upload_prefix).selectExpr(
        "name",
        f"coalesce({batch_id_expr}, xxhash64(name)) AS batch_id",
        "modified AS received_at",
    )
    warehouse.ensure_tables(SCHEMAS)
    with warehouse.change() as change:
        contents = with_contents(_filter_unprocessed_requests(files, change), folder)
        batches = contents.selectExpr("*", "try_validate_utf8(string(content)) AS body")
        _stage_unprocessed_batches(batches, change, strict)


def stage_batches(
    batches: DataFrame,
    change: Transaction,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> None:
    """Stage the events, receipts, rejections and responses for unprocessed requests in `change`."""
    _stage_unprocessed_batches(
        _filter_unprocessed_requests(batches, change), change, strict, loaded_at
    )


def _filter_unprocessed_requests(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    processed_ids = prune_to_batch_keys(
        snapshot.read(REQUESTS).select("batch_id"), requests, ["batch_id"]
    )
    return skew_join(requests, processed_ids, ["batch_id"], "left_anti")


def _stage_unprocessed_batches(
    batches: DataFrame,
    change: Transaction,
    strict: bool,
    loaded_at: datetime | None = None,
) -> None:
    # Materialize so that the foreign key lookups do not reparse the request bodies.
    parsed = written(
        validate_payloads(explode_batches(batches)).selectExpr(
            "* EXCEPT (element, refused_body)",
            "coalesce(to_json(element), refused_body) AS event",
        )
    )
    elements = _with_foreign_key_errors(parsed, change)
    validated, counts = checkpoint_with_metrics(
        _roll_back_requests(elements) if strict else _reject_events(elements),
        elements=F.count("*"),
        accepted=F.count_if("accepted"),
    )
    if not counts["elements"]:
        return
    writes = [
        partial(change.append, REQUESTS, _build_responses(validated)),
        partial(change.append, REJECTIONS, _build_rejections(validated)),
    ]
    if counts["accepted"]:
        accepted = validated.filter("accepted").select(
            *_ARRIVAL_ORDER, *EVENT_DEDUP_KEYS
        )
        writes.append(
            partial(_append_events, change, accepted, counts["accepted"], loaded_at)
        )
    run_concurrently(change.spark, writes)


def _with_foreign_key_errors(elements: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Flag elements that pass payload validation as `is_valid` and add their foreign key errors."""
    flagged = elements
    for parent in EVENTS.parents:
        parent_keys = snapshot.read(parent.name).selectExpr(
            parent.key, f"true AS {parent.key}_known"
        )
        flagged = skew_join(
            flagged,
            prune_to_batch_keys(parent_keys, elements, [parent.key]),
            [parent.key],
            "left",
        )
    fk_errors = error_messages(
        [
            Rule("Unknown user_id", F.expr("user_id_known IS NULL")),
            Rule(
                "Unknown product_id", F.expr("has_product AND product_id_known IS NULL")
            ),
        ]
    )
    return (
        flagged.withColumn("is_valid", F.expr("size(errors) = 0"))
        .withColumn(
            "errors", F.when(F.col("is_valid"), fk_errors).otherwise(F.col("errors"))
        )
        .withColumn("event", F.expr("IF(size(errors) > 0, event, NULL)"))
        .select(
            *_ARRIVAL_ORDER, *EVENT_DEDUP_KEYS, "event", "refusal", "is_valid", "errors"
        )
    )


def _reject_events(elements: DataFrame) -> DataFrame:
    """Reject elements with errors without failing the rest of their request."""
    return elements.selectExpr(
        "*",
        "size(errors) = 0 AS accepted",
        "size(errors) > 0 AND refusal IS NULL AS rejected",
        "false AS rolls_back",
    )


def _roll_back_requests(elements: DataFrame) -> DataFrame:
    """Reject invalid elements and roll back requests where a valid one violates a foreign key."""
    elements = checkpoint(
        elements.selectExpr("*", "is_valid AND size(errors) > 0 AS rolls_back")
    )
    failed_batches = (
        elements.filter("rolls_back")
        .selectExpr("batch_id", "true AS failed")
        .distinct()
    )
    return skew_join(elements, failed_batches, ["batch_id"], "left").selectExpr(
        *elements.columns,
        "is_valid AND failed IS NULL AS accepted",
        "NOT is_valid AND refusal IS NULL AS rejected",
    )


def _build_rejections(validated: DataFrame) -> DataFrame:
    """Return elements with errors, plus each rejected request body in full at index -1."""
    reasons = F.expr("IF(refusal IS NULL, errors, array(refusal))")
    return validated.filter("size(errors) > 0").withColumn("errors", reasons)


def _build_responses(validated: DataFrame) -> DataFrame:
    """Build one response per request. `rejected_indexes` is bounded by the size of one body."""
    rejected_index = F.expr("IF(rejected, element_index, NULL)")
    return (
        validated.groupBy("batch_id", "received_at", "refusal")
        .agg(
            F.expr("count_if(accepted) AS inserted"),
            F.expr("count_if(rejected) AS rejected"),
            F.sort_array(F.collect_list(rejected_index)).alias("rejected_indexes"),
            F.expr("bool_or(rolls_back) AS rolled_back"),
        )
        .selectExpr(
            "*",
            f"IF(rolled_back, '{ROLLED_BACK}', refusal) AS reason",
            """CASE
                WHEN refusal IS NOT NULL THEN 400
                WHEN rolled_back THEN 500
                WHEN rejected > 0 THEN 207
                ELSE 201
            END AS status_code""",
        )
    )


def _append_events(
    change: Transaction, accepted: DataFrame, count: int, loaded_at: datetime | None
) -> None:
    max_event_id = _get_max_event_id(change)
    events = with_generated_ids(
        accepted, EVENTS, _ARRIVAL_ORDER, max_event_id, loaded_at or now()
    )
    appends = [
        partial(change.append, table, events) for table in (EVENTS.name, RECEIPTS)
    ]
    run_concurrently(change.spark, appends)
    change.set_mark(
        _MAX_EVENT_ID_MARKER, {_get_event_log_version(change): max_event_id + count}
    )


def _get_max_event_id(snapshot: Snapshot) -> int:
    """Return the max event id, scanning the log only if no ingest cached it for this version."""
    cached_max_id = snapshot.mark(_MAX_EVENT_ID_MARKER, {}).get(
        _get_event_log_version(snapshot)
    )
    if cached_max_id is not None:
        return cached_max_id
    return (
        snapshot.read(EVENTS.name).selectExpr("coalesce(max(event_id), 0)").first()[0]
    )


def _get_event_log_version(snapshot: Snapshot) -> str:
    return str(snapshot.version(EVENTS.name))


def read_ingested_events(warehouse: Warehouse) -> DataFrame:
    """Read the events ingested from requests, each with its batch id and element index."""
    snapshot = warehouse.snapshot()
    receipts = snapshot.read(RECEIPTS).drop("created_at")
    is_recent = F.col("event_id") >= receipts.select(F.min("event_id")).scalar()
    events = snapshot.read(EVENTS.name).filter(is_recent)
    return receipts.join(events, "event_id").select(
        *receipts.columns, *EVENT_DEDUP_KEYS
    )


def read_responses(warehouse: Warehouse) -> DataFrame:
    """Read all responses, with their rejected elements nested as `invalid_events`."""
    snapshot = warehouse.snapshot()
    rejections_expr = (
        "sort_array(collect_list(struct(element_index AS index, event, errors)))"
    )
    elements = snapshot.read(REJECTIONS).filter("element_index >= 0")
    rejections = elements.groupBy("batch_id").agg(
        F.expr(rejections_expr).alias("nested")
    )
    responses = snapshot.read(REQUESTS).join(rejections, "batch_id", "left")
    return responses.selectExpr(
        "* EXCEPT (rejected_indexes, nested)",
        "coalesce(nested, array()) AS invalid_events",
    )
