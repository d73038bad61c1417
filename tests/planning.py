"""Helpers for inspecting the physical plans of DataFrames that a job writes or returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``watch`` on every DataFrame written from any thread while the context is active."""

    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            watch(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


@contextmanager
def forbidden_in_plans(
    operators: Sequence[str],
) -> Iterator[Callable[[DataFrame], None]]:
    """Fail any write whose plan contains one of ``operators``. Yield the check for use on returned DataFrames."""

    def check_plan(df: DataFrame) -> None:
        plan = get_physical_plan(df)
        assert not any(operator in plan for operator in operators), plan

    with watching_writes(check_plan):
        yield check_plan
