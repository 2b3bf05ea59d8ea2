"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently so small jobs do not leave the cluster idle. Return results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], inputs: Mapping[str, Any]
) -> dict[str, Any]:
    """Apply ``action`` to each input value concurrently and return the results under the same keys."""
    return dict(
        zip(
            inputs,
            run_concurrently(
                spark, *(partial(action, value) for value in inputs.values())
            ),
        )
    )
