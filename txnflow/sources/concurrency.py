"""Run independent writes concurrently, so that a small write does not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` function. On exit, wait for all submitted calls and raise if any failed."""
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args: object) -> Future:
            # Inherit the job group so that stopping a stream also cancels its writes.
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(copy_context().run), func, *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
