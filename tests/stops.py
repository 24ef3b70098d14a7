"""Fault injection helpers that simulate mid-job crashes and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


@contextmanager
def stopped_at(
    owner: object, name: str, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to fail on call number ``call_no`` and assert that the block raises.

    The failure replaces that call or, if ``after`` is set, is raised once the call completes.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped on purpose")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if the executors had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
