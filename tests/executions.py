"""Capture the Spark SQL executions triggered by a block of test code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Execution(NamedTuple):
    """An action's final physical plan and its task count per stage, in stage order."""

    plan: str
    tasks: list[int]


@contextmanager
def executions(spark: SparkSession) -> Iterator[list[Execution]]:
    """Yield a list that is populated on exit with the block's executions, including streaming ones."""
    store = spark._jsparkSession.sharedState().statusStore()
    tracker = spark.sparkContext.statusTracker()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList()

    previous, captured = list_executions(), []
    last_id = -1 if previous.isEmpty() else previous.last().executionId()
    yield captured
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        stages = map(
            tracker.getStageInfo,
            sorted(map(int, execution.stages().mkString(" ").split())),
        )
        task_counts = [stage.numTasks for stage in stages if stage]
        captured.insert(0, Execution(execution.physicalPlanDescription(), task_counts))
