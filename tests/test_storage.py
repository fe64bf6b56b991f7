import time
from types import SimpleNamespace

import pytest

from tillwise import storage
from tillwise.concurrency import ConcurrencyLimiter, map_concurrently


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.shared_folder(session) == "hdfs:///shared"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session("yarn", {}))


def test_checkpoint_survives_source_overwrite(spark, tmp_path):
    source_df = storage.materialize_parquet(spark.range(5), str(tmp_path / "source"))
    checkpointed_df = storage.checkpoint_df(source_df)
    storage.materialize_parquet(spark.range(0), str(tmp_path / "source"))
    assert checkpointed_df.count() == 5


def test_scratch_scope_deletes_only_its_own_tables_when_thread_fails(spark):
    unscoped_df = storage.materialize_parquet(
        spark.range(3), storage.scratch_path(spark, "kept")
    )
    paths = []

    def write_and_fail(name: str) -> None:
        paths.append(storage.scratch_path(spark, name))
        storage.materialize_parquet(spark.range(1), paths[0])
        raise OSError

    with pytest.raises(OSError), storage.scratch_scope(spark):
        map_concurrently(spark, write_and_fail, ["table"])
    assert not storage.exists(spark, paths[0]) and unscoped_df.count() == 3


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "me")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("owner")), range(3)
    )
    assert results == [(0, "me"), (1, "me"), (2, "me")]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_concurrency_limit_is_enforced_across_nested_pools(spark):
    limiter = ConcurrencyLimiter(5)
    in_use = []
    usage_samples = []

    def run_task(permits: int) -> None:
        with limiter.holding(permits):
            in_use.append(min(permits, 5))
            usage_samples.append(sum(in_use))
            time.sleep(0.01)
            in_use.remove(min(permits, 5))

    map_concurrently(
        spark, lambda _: map_concurrently(spark, run_task, [1, 2, 2, 9]), range(4)
    )
    assert len(usage_samples) == 16 and max(usage_samples) == 5
