"""Stopping a job at a chosen point, as the loss of its application would."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cotejo.sources.stored import StoredTable


@contextmanager
def stopping_before_commit(table: StoredTable) -> Iterator[None]:
    """The block must get as far as committing to `table`, and fails there with its files already written."""
    with patch.object(table, "commit", side_effect=RuntimeError("stopped on purpose")):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
