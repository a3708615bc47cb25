"""Run independent steps concurrently so that small Spark jobs do not leave cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 6

SubmitFn = Callable[..., Future]


@contextmanager
def background(spark: SparkSession) -> Iterator[SubmitFn]:
    """Yield `submit(step, *args)`. On exit, wait for all steps and propagate any failure.

    Steps inherit the caller's job group and scheduler pool. Pending steps are cancelled once a
    failure is raised.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    futures: list[Future] = []

    def submit(step: Callable, *args) -> Future:
        future = pool.submit(inheritable_thread_target(spark)(step), *args)
        futures.append(future)
        return future

    try:
        yield submit
        for future in futures:
            future.result()
    finally:
        pool.shutdown(cancel_futures=True)
