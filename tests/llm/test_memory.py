"""Test that completed steps release off-heap executor resources. All texts are synthetic."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, write_table
from tests.support import create_df
from tillhouse.llm.documents import apply_text_udf
from tillhouse.llm.exact_dedup import DedupStream
from tillhouse.llm.training import SampleLimits, fit_on_executor

SCRATCH_MB = 200


@pytest.fixture
def hungry_work():
    """Return a function that captures its process status while holding temporary Arrow buffers."""

    def allocate_and_read_status():
        buffers = [pa.repeat(1, 1 << 17) for _ in range(SCRATCH_MB)]
        status = Path("/proc/self/status").read_text()
        buffers.clear()
        return status

    return allocate_and_read_status


def get_released_memory_mb(status):
    """Return the drop in a process's anonymous RSS, in MB, since `status` was captured."""

    def parse_field(name, text):
        return int(re.search(rf"^{name}:\s+(\d+)", text, re.MULTILINE)[1])

    current_status = Path(f"/proc/{parse_field('Pid', status)}/status").read_text()
    return (
        parse_field("RssAnon", status) - parse_field("RssAnon", current_status)
    ) / 1024


def list_open_state_files(spark):
    descriptors = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/fd").iterdir()
    return {
        path for path in map(os.path.realpath, descriptors) if "StateStoreId" in path
    }


def test_worker_releases_memory_after_text_udf(spark, hungry_work):
    docs = create_df(spark, "doc_id bigint, text string", [(1, "one")])
    [[status]] = docs.select(
        apply_text_udf(lambda: lambda text: hungry_work(), "string")
    ).collect()
    assert get_released_memory_mb(status) > 0.9 * SCRATCH_MB


def test_worker_releases_memory_after_training(spark, hungry_work):
    docs = create_df(spark, "doc_id bigint, text string", [(1, "one")])
    labels = create_df(spark, "doc_id bigint, label int", [(1, 1)])
    fit_result = fit_on_executor(
        docs, labels, SampleLimits(), lambda sample: {"status": hungry_work()}
    )
    assert get_released_memory_mb(fit_result["status"]) > 0.9 * SCRATCH_MB


def test_state_stores_are_closed_after_stream_completes(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id % 50}") for doc_id in range(100)]
    input_dir = write_table(tmp_path / "inbox", "documents", DOCUMENT_SCHEMA, rows)
    open_files_before = list_open_state_files(spark)
    stream = DedupStream(spark, input_dir, str(tmp_path / "state")).catch_up()
    assert not list_open_state_files(spark) - open_files_before
    assert stream.verdicts().filter("kept").count() == 50
