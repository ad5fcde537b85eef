"""Memoization for large column expressions, since building each expression node requires a JVM call."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext


def per_application(build: Callable) -> Callable:
    """Cache results per SparkContext, since a column cannot outlive the JVM that it was built in."""
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
