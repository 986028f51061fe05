"""Tests for intermediate result storage and for restoring the caller's Spark session config."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from touchpoint.operators.lineage import materialize
from touchpoint.session import session_settings, wide_row_settings
from touchpoint.sources.folder import get_shared_folder
from touchpoint.streaming.app_events import stream_app_event_routing


def make_session_without_shared_dir(
    master: str, checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_results_are_written_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_shared_folder(spark).path.removeprefix("file:") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_dir("yarn", checkpoint_dirs))
    assert checkpoint_dirs == []


def test_local_mode_falls_back_to_temp_dir():
    checkpoint_dirs = []
    assert [
        get_shared_folder(
            make_session_without_shared_dir("local[2]", checkpoint_dirs)
        ).path
    ] == checkpoint_dirs


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(OSError), session_settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise OSError
    assert spark.conf.getAll == original_conf


def test_wide_row_settings_apply_until_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(wide_row_settings(spark))
        second.enter_context(wide_row_settings(spark))
        first.close()
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.conf.getAll == original_conf


def test_stream_leaves_session_unchanged(spark, awkward_source):
    original_conf = spark.conf.getAll
    stream_app_event_routing(spark, awkward_source)
    assert spark.conf.getAll == original_conf and not spark.streams.active
