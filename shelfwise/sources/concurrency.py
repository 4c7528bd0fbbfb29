"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfwise.sources.scratch import get_shared_dir

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a small number of items and return the results in input order."""
    items = list(items)
    if len(items) == 1:
        return [job(items[0])]
    # Resolve the shared directory up front so the threads do not race to create their own.
    get_shared_dir(spark)
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's context, job group and local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
