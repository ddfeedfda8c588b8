"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from dockhour.llm import joins


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def nothing_is_small(monkeypatch, configure, many_tasks):
    """Force large-table code paths by disabling broadcasts and shuffle partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
