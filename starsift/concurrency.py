"""Submitting independent Spark jobs side by side, so that small ones share the cluster."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run a handful of steps at once, in the caller's job group, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def computed_once(method: Callable) -> property:
    """A cached property that steps running side by side wait for, instead of computing it too."""
    name = method.__name__

    @wraps(method)
    def get(self):
        with vars(self).setdefault(f"_{name}_lock", threading.Lock()):
            if name not in vars(self):
                vars(self)[name] = method(self)
        return vars(self)[name]

    return property(get)
