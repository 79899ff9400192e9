from __future__ import annotations

import os
import shutil
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pitchpace import schemas, scratch
from pitchpace.concurrency import run_concurrently
from pitchpace.sources.table import Table
from tests.builders import values
from tests.stored import appearances, failing, get_local_input_files

ZERO_RETENTION = timedelta(0)


@pytest.fixture
def games(spark, tmp_path):
    return Table(spark, str(tmp_path / "games"), schemas.APPEARANCE, ("game_id",))


def list_data_files(table):
    return set(Path(table.path).rglob("part-*"))


def backdate_files(table, days):
    for path in Path(table.path).rglob("*"):
        os.utime(path, (time.time(), path.stat().st_mtime - days * 86_400))


def test_scratch_scope_deletes_its_tables_only_on_success(spark):
    outer_df = scratch.saved(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_dfs = run_concurrently(spark, [partial(scratch.saved, outer_df)] * 2)
        files = [path for df in scoped_dfs for path in get_local_input_files(df)]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    with pytest.raises(InterruptedError), scratch.scratch_scope(spark):
        retained_df = scratch.saved(outer_df)
        raise InterruptedError
    assert retained_df.count() == scratch.saved(outer_df).count() == 3


def test_run_steps_retains_only_input_and_final_result(spark, tmp_path, monkeypatch):
    input_df = scratch.saved(appearances(spark, ("1", "a")))
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    result_df = scratch.run_steps(
        input_df, [lambda df: scratch.saved(df).union(df)] * 3
    )
    assert set(tmp_path.iterdir()) == {
        path.parent for path in get_local_input_files(result_df)
    }
    assert (input_df.count(), result_df.count()) == (1, 8)
    with pytest.raises(PySparkException, match="stopped"):
        scratch.run_steps(input_df, [failing])
    assert input_df.count() == 1
