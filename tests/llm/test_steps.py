"""Test that concurrent steps restore the Spark session configuration."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from ritornel.llm import steps


def test_restores_config_when_concurrent_steps_finish_in_start_order(
    spark, monkeypatch
):
    dfs = spark.range(1), spark.range(2)
    started, can_finish = ({df: Event() for df in dfs} for _ in range(2))

    def blocking_materialize(df) -> str:
        started[df].set()
        can_finish[df].wait(60)
        return spark.conf.get(steps.SHUFFLE_CLEANUP_CONF)

    monkeypatch.setattr(steps, "materialize", blocking_materialize)
    with ThreadPoolExecutor() as pool:
        futures = []
        for df in dfs:
            futures.append(pool.submit(steps.settle, df))
            started[df].wait(60)
        for df, future in zip(dfs, futures):
            can_finish[df].set()
            assert future.result() == "true"
    assert spark.conf.get(steps.SHUFFLE_CLEANUP_CONF) == "false"
