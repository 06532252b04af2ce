"""SparkSession configuration. The library works with any session; the CLI uses this builder."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a builder with the library defaults. Master and resources are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        # Optimize skewed joins even when that introduces an extra shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # The JVM won't JIT-compile larger methods, so let Spark split codegen for very wide tables.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Capturing each expression's Python call site makes building a plan several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value such as "128m" in bytes."""
    number, unit = re.fullmatch(
        r"\s*(\d+)([kmgtp]?)b?\s*", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    changed = [key for key in values if previous[key] != values[key]]
    for key in changed:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])
