"""Spark session creation and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_session(app_name: str) -> SparkSession:
    """Get or create a session with the deployment's config, enabling AQE to handle data skew."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.adaptive.enabled", "true"
    )
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run small independent actions in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize the expressions returned by ``build`` per SparkContext.

    Each Column operation makes several JVM calls, and a streaming job would otherwise repeat
    thousands of them per micro-batch. Callers must not mutate the cached result.
    """
    cached_build = lru_cache(lambda _sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
