"""Fault injection helpers for failing a job at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from farehouse.storage.table import Table


@contextmanager
def failing_commit(table: Table) -> Iterator[None]:
    """Make commits to the table fail, and assert that the enclosed job raises the injected error."""
    storage_error = OSError("the storage went away")
    with patch.object(table, "commit", side_effect=storage_error):
        with pytest.raises(Exception, match=str(storage_error)):
            yield
