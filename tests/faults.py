"""Fault injection helpers for running jobs."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from featurecast.sources.keyed_table import KeyedTable


@contextmanager
def stoppable_upserts():
    """Patch ``KeyedTable.upsert`` and yield a ``fail_after_upsert(path, version)`` context manager.

    It injects a failure right after that version is upserted and asserts that the job raises it.
    """
    failure_versions = {}
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, *args, **kwargs):
        upserted_df = original_upsert(table, *args, **kwargs)
        if (
            table.path in failure_versions
            and table.last_version() == failure_versions[table.path]
        ):
            raise RuntimeError("injected failure")
        return upserted_df

    @contextmanager
    def fail_after_upsert(path, version):
        failure_versions[path] = version
        with pytest.raises(Exception, match="injected failure"):
            yield
        del failure_versions[path]

    with patch.object(KeyedTable, "upsert", upsert_then_fail):
        yield fail_after_upsert
