"""Memoization for column expressions. Building a large one takes hundreds of JVM calls."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

P = ParamSpec("P")
T = TypeVar("T")


def built_once(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize a function that builds columns from hashable arguments, per SparkContext."""

    @lru_cache(maxsize=1024)
    def cached_build(_context: SparkContext, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
