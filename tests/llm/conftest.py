"""Fixtures that make small corpora exercise the large-corpus code paths."""

from __future__ import annotations

import pytest

from panelforge import limits
from panelforge.llm.tasks import GROUP_BYTES
from panelforge.llm.tiles import TILE_ROWS


@pytest.fixture
def tiny_tasks(set_conf):
    """Disable automatic broadcast joins, force many groups and lower the hot-key threshold."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(limits.TASK_ROWS.key, 50)
    set_conf(GROUP_BYTES.key, 20_000)
    set_conf(TILE_ROWS.key, 25)
