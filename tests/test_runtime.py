"""Test scratch storage and concurrent job execution."""

from pathlib import Path
from time import sleep
from types import SimpleNamespace

import pytest

from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    passing_table,
    create_scratch_folder,
)
from reelmart.runtime.session import run_concurrently, using_settings


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_temp_table_and_config_overrides_are_cleaned_up_on_error(spark):
    config_key = "spark.sql.shuffle.partitions"
    with pytest.raises(InterruptedError), using_settings(spark, {config_key: "3"}):
        with passing_table(spark.range(3), "numbers") as numbers_df:
            file = Path(numbers_df.inputFiles()[0].removeprefix("file://"))
            assert file.exists() and spark.conf.get(config_key) == "3"
            raise InterruptedError
    assert not file.parent.exists() and spark.conf.get(config_key) == "8"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "numbers")


def test_move_does_not_overwrite_target(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("new", "new")
    folder.write_text("old", "öld")
    with pytest.raises(FileExistsError):
        folder.move("new", "old")
    assert folder.read_text("old") == Path(folder.path("old")).read_text() == "öld"


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    completed = []

    def run_slow_task():
        sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"failing": lambda: 1 / 0, "slow": run_slow_task})
    assert completed == ["slow"]
