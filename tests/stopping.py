"""Fault injection for simulating a crash partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cardlake import Lake
from cardlake.tables import Table


@contextmanager
def stopped_after_writing(table: Table) -> Iterator[None]:
    """Inject an error right after the first write to ``table`` and assert that the block raises it."""

    def inject_failure(write):
        def wrapper(lake, target_table, *args, **kwargs):
            result = write(lake, target_table, *args, **kwargs)
            if target_table == table:
                raise RuntimeError("stopped by the test")
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for name in ("replace", "replace_partitions", "append_missing"):
            patch.setattr(Lake, name, inject_failure(getattr(Lake, name)))
        yield
