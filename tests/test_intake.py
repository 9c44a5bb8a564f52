"""Tests for event ingestion and feed file processing. Requests and payments are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.shop import make_payment_record
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)
from tillhouse.operators.queries import feed_job_ledger
from tillhouse.plain_sql import load_sql
from tillhouse.plans import feed, ingest, queries
from tillhouse.plans.feed import FeedOptions
from tillhouse.schema import EVENT_BATCH_SCHEMA, EVENTS, USERS
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming.intake import (
    start_feed_folder_stream,
    start_request_folder_stream,
)
from tillhouse.streaming.sink import Sink

PAGE_VIEW_EVENT = {
    "user_id": 1,
    "event_type": "page_view",
    "event_timestamp": "2024-05-01T10:00:00+02:00",
}


def requests(spark, bodies):
    rows = [
        (batch_id, "2024-05-01", json.dumps(body)) for batch_id, body in bodies.items()
    ]
    return create_df(spark, EVENT_BATCH_SCHEMA, rows)


def test_ingestion_is_idempotent_across_crashes_and_retries(spark, shop, crash):
    batches_df = requests(
        spark,
        {
            1: [
                PAGE_VIEW_EVENT | {"event_id": 1},
                PAGE_VIEW_EVENT | {"user_id": 9},
                PAGE_VIEW_EVENT,
            ],
            2: [],
        },
    )
    with crash(2):
        ingest.ingest_batches(batches_df, shop)
    for _ in range(2):
        responses_df = ingest.ingest_batches(batches_df, shop)
        assert collect_sorted_tuples(responses_df.drop("received_at")) == [
            (1, 207, 2, 1, [1], None),
            (2, 400, 0, 0, [], "Events array cannot be empty"),
        ]
        assert collect_sorted_tuples(shop.read("events"), "event_id") == [
            (1,),
            (2,),
            (7,),
            (8,),
            (9,),
        ]
    assert collect_sorted_tuples(shop.read(ingest.REJECTIONS))[1:] == [
        (2, -1, "[]", ["Events array cannot be empty"])
    ]
    (rejection,) = collect_sorted_tuples(
        ingest.read_responses(shop), "batch_id", "invalid_events"
    )[0][1]
    assert (rejection["index"], rejection["errors"]) == (1, ["Unknown user_id"])
    assert json.loads(rejection["event"]) == PAGE_VIEW_EVENT | {"user_id": 9}


def test_event_id_sequence_continues_after_direct_append(spark, shop):
    ingest.ingest_batches(requests(spark, {1: [PAGE_VIEW_EVENT]}), shop)
    ingest.ingest_batches(requests(spark, {2: [PAGE_VIEW_EVENT]}), shop)
    with shop.change() as transaction:
        transaction.append(
            "events",
            create_df(spark, EVENTS.schema, [(50, 1, "purchase", 1, "2024-05-01")]),
        )
    ingest.ingest_batches(requests(spark, {3: [PAGE_VIEW_EVENT]}), shop)
    assert collect_sorted_tuples(
        shop.read(ingest.RECEIPTS), "batch_id", "event_id"
    ) == [(1, 8), (2, 9), (3, 51)]


def test_strict_request_inserts_valid_events_atomically(spark, shop):
    batches_df = requests(
        spark,
        {
            1: [PAGE_VIEW_EVENT, PAGE_VIEW_EVENT | {"product_id": True}],
            2: [PAGE_VIEW_EVENT, {}],
        },
    )
    responses_df = ingest.ingest_batches(batches_df, shop, strict=True)
    assert collect_sorted_tuples(
        responses_df, "status_code", "inserted", "rejected", "reason"
    ) == [
        (207, 1, 1, None),
        (500, 0, 0, ingest.ROLLED_BACK),
    ]
    assert collect_sorted_tuples(
        ingest.read_ingested_events(shop), "batch_id", "event_id"
    ) == [(2, 8)]


def test_every_request_file_gets_a_response(shop, tmp_path):
    folder = tmp_path / "requests"
    folder.mkdir()
    for name, body in {"1.json": "", "2.json": json.dumps([PAGE_VIEW_EVENT])}.items():
        (folder / name).write_text(body)
        start_request_folder_stream(str(folder), Sink(shop)).awaitTermination()
    assert collect_sorted_tuples(
        shop.read(ingest.REQUESTS), "batch_id", "status_code"
    ) == [(1, 400), (2, 201)]


def test_id_that_loses_precision_as_double_matches_no_user(spark, shop):
    with shop.change() as transaction:
        user = (2**53, "c@x.example", "C", "2024-01-01")
        transaction.append("users", create_df(spark, USERS.schema, [user]))
    user_ids = {1: f"{2**53 + 1}e0", 2: str(2**53), 3: "1e0"}
    body = json.dumps([PAGE_VIEW_EVENT | {"user_id": "?"}])
    rows = [
        (batch_id, "2024-05-01", body.replace('"?"', user_id))
        for batch_id, user_id in user_ids.items()
    ]
    responses_df = ingest.ingest_batches(
        create_df(spark, EVENT_BATCH_SCHEMA, rows), shop
    )
    assert collect_sorted_tuples(responses_df, "batch_id", "inserted") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_event_ids_follow_arrival_order_and_share_load_timestamp(spark, dataset):
    assigned_ids_df = queries.assign_event_ids(spark, dataset)
    events_sql = load_sql("plans/ingested_events")
    expected_sql = f"SELECT batch_id, element_index, event_id FROM ({events_sql})"
    assert_matches_sql(assigned_ids_df.drop("created_at"), dataset, expected_sql)
    load_times = set(collect_sorted_tuples(assigned_ids_df, "created_at"))
    assert len(load_times) <= 1 and (None,) not in load_times


def test_responses_nest_rejected_events_in_order(spark, awkward):
    responses_df = queries.ingest_responses(spark, awkward).selectExpr(
        "* EXCEPT (received_at, reason, invalid_events)",
        "invalid_events.index AS rejected_indexes",
    )
    assert_matches_sql(responses_df, awkward, load_sql("plans/ingest_answers"))


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.txt").write_text(
        make_payment_record("T1")
        + make_payment_record("T2", "oops")
        + make_payment_record("T3", "-1.5")
    )
    (folder / "B empty.txt").write_text("")
    (folder / "c.txt").write_text("junk")
    return folder


def collect_job_statuses(warehouse):
    report_df = feed.build_job_report(warehouse.snapshot())
    return collect_sorted_tuples(
        report_df, "job_id", "file_name", "status", "raw_lines", "records_ok"
    )


def test_files_are_routed_with_their_content(spark, warehouse, inbox, tmp_path):
    options = FeedOptions(str(tmp_path / "ok"), str(tmp_path / "error"), reverse=True)
    assert feed.process_folder(str(inbox), warehouse, options) == 3
    assert feed.process_folder(str(inbox), warehouse, options) == 0
    assert collect_job_statuses(warehouse) == [
        ("JOB_1", "c.txt", "error", 1, 0),
        ("JOB_2", "a.txt", "finished", 3, 2),
        ("JOB_3", "B empty.txt", "error", 0, 0),
    ]
    ok_files, error_files = (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{name}/*"))
        for name in ("ok", "error")
    )
    assert ok_files == [("a.txt", (inbox / "a.txt").read_bytes())]
    assert error_files == [("B empty.txt", b""), ("c.txt", b"junk")]


def test_files_are_routed_regardless_of_name_or_encoding(warehouse, inbox):
    valid_record = make_payment_record("T5").encode()
    contents = dict.fromkeys(["_x.txt", ".x.txt", "ж" * 60, "a:b"], valid_record)
    contents["latin"] = valid_record + b"\xe9"
    for name, content in (contents | {"unreadable\udce9": valid_record}).items():
        (inbox / name).write_bytes(content)
    assert feed.process_folder(str(inbox), warehouse) == 9
    routed_files = {
        name: rest
        for name, *rest in collect_sorted_tuples(
            feed.read_routed_files(warehouse.snapshot())
        )
    }
    for name, content in contents.items():
        assert routed_files[name] == [content, "error" if name == "latin" else "ok"]
    assert (
        routed_files["unreadable\\xe9"] == [None, "error"]
        and len(collect_job_statuses(warehouse)) == 9
    )


def test_rerun_does_not_read_processed_files(warehouse, inbox, monkeypatch):
    feed.process_folder(str(inbox), warehouse)
    (inbox / "d.txt").write_text(make_payment_record("T4"))
    opened_files = []
    original_with_contents = feed.with_contents

    def spy_with_contents(files_df, folder):
        opened_files.extend(collect_sorted_tuples(files_df, "name"))
        return original_with_contents(files_df, folder)

    monkeypatch.setattr(feed, "with_contents", spy_with_contents)
    assert feed.process_folder(str(inbox), warehouse) == 1 and opened_files == [
        ("d.txt",)
    ]


def test_interrupted_jobs_resume_with_original_ids(warehouse, inbox, crash):
    with crash(3):
        feed.process_folder(str(inbox), warehouse)
    assert [job[2:] for job in collect_job_statuses(warehouse)] == [
        ("processing", None, None)
    ] * 3
    (inbox / "0.txt").write_text(make_payment_record("T4"))
    assert feed.process_folder(str(inbox), warehouse) == 4
    assert [job[:3] for job in collect_job_statuses(warehouse)] == [
        ("JOB_1", "B empty.txt", "error"),
        ("JOB_2", "a.txt", "finished"),
        ("JOB_3", "c.txt", "error"),
        ("JOB_4", "0.txt", "finished"),
    ]
    assert collect_sorted_tuples(warehouse.read(feed.RECORDS), "transaction_id") == [
        ("T1",),
        ("T3",),
        ("T4",),
    ]


def test_processing_empty_or_missing_folder_is_noop(warehouse, tmp_path):
    (tmp_path / "empty").mkdir()
    assert feed.process_folder(str(tmp_path / "empty"), warehouse) == 0
    assert feed.process_folder(str(tmp_path / "missing"), warehouse) == 0
    assert collect_job_statuses(warehouse) == []


def test_restarted_folder_stream_processes_only_new_files(warehouse, inbox):
    start_feed_folder_stream(str(inbox), Sink(warehouse)).awaitTermination()
    first_run_jobs = collect_job_statuses(warehouse)
    (inbox / "0 empty.txt").write_text("")
    start_feed_folder_stream(str(inbox), Sink(warehouse)).awaitTermination()
    assert len(first_run_jobs) == 3
    assert collect_job_statuses(warehouse) == [
        *first_run_jobs,
        ("JOB_4", "0 empty.txt", "error", 0, 0),
    ]


def test_job_report_matches_reference_sql(spark, warehouse, dataset):
    feed.process_files(Dataset(spark, dataset).feed_files, warehouse)
    assert_matches_sql(
        feed.build_job_report(warehouse.snapshot()),
        dataset,
        load_sql("plans/feed_jobs"),
    )


def test_job_metrics_are_populated_only_for_finished_files(spark, awkward):
    jobs_df = feed_job_ledger(spark, awkward).selectExpr(
        "file AS file_name", "input_processor.*"
    )
    metric_columns = (
        "elapsed_time_in_millisecs",
        "elapsed_time_in_secs",
        "valid_transac_perc",
        "tps",
    )
    finished_df = jobs_df.filter("status != 'processing'").select(
        "file_name", *metric_columns
    )
    assert_matches_sql(finished_df, awkward, load_sql("operators/feed_metrics"))
    running_jobs = collect_dicts(
        jobs_df.filter("status = 'processing'").select(
            *metric_columns, "summary.totals.*"
        )
    )
    assert running_jobs and all(
        value is None for job in running_jobs for value in job.values()
    )
