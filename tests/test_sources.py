"""Test file reads and writes. The corrupt file contents are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest

from tests.support import collect_sorted_tuples
from tillhouse.session import override_settings, run_concurrently
from tillhouse.sources import scratch
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.text_files import list_files, with_contents


def test_reads_regular_files_as_raw_bytes(spark, tmp_path):
    inbox = tmp_path / "in box%20"
    (inbox / "a folder").mkdir(parents=True)
    contents = {
        "a b+%20[1]:.txt": b"x\r\n",
        "_empty": b"",
        ".x.gz": b"\xff",
        "ж" * 120: b"x",
    }
    for name, content in (contents | {"~upload": b"x", "latin\udce9": b"x"}).items():
        (inbox / name).write_bytes(content)
    files = with_contents(list_files(spark, str(inbox), upload_prefix="~"), str(inbox))
    assert dict(collect_sorted_tuples(files, "name", "content")) == contents | {
        "latin\\xe9": None
    }


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.written(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.written(spark.range(3))]
        )
    assert unscoped_df.count() == 3
    assert not any(HadoopPath(spark, file).exists() for file in scoped_df.inputFiles())


def test_scratch_uses_session_checkpoint_dir(spark, tmp_path):
    scratch.get_checkpoint_dir(spark)
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with override_settings(spark, allow_core_settings):
        with override_settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            materialized_df = scratch.written(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
