"""Tests for shared storage, bounded collects and concurrent actions."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import runtime


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(session, "table").startswith(
        "hdfs:///shared/riskloom-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(runtime.get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_stub_session("yarn", {}))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(runtime.TooManyRowsError):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_memoized_action_runs_once_for_concurrent_callers(spark):
    calls = []
    memoized = runtime.memoize_action(lambda: calls.append(1) or spark.range(5).count())
    assert runtime.run_concurrently(spark, dict.fromkeys("abc", memoized)) == {
        "a": 5,
        "b": 5,
        "c": 5,
    }
    assert calls == [1]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_cleanup_scratch_removes_only_current_run_checkpoints(spark, monkeypatch):
    shared_dir = Path(runtime.get_shared_dir(spark).removeprefix("file:"))
    monkeypatch.setattr(runtime, "_own_folders", [])
    monkeypatch.setattr(runtime, "_SCRATCH_NAME", f"riskloom-{uuid.uuid4().hex}")
    external_df = spark.range(3).checkpoint()
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    run_df = runtime.checkpoint(runtime.store(spark.range(5)))
    assert (
        run_df.count() == 5 and set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    )

    runtime.cleanup_scratch(spark)
    assert (
        set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
        and not (shared_dir / runtime._SCRATCH_NAME).exists()
    )
    assert external_df.count() == 3
