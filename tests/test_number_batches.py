"""Numeric Arrow batches skip per-row size checks, while other jobs keep their byte limit."""

from __future__ import annotations

import pytest

from panelforge.session import ARROW_BATCH_BYTES_KEY, batches_by_rows


def test_arrow_byte_limit_is_disabled_only_inside_context(spark):
    with pytest.raises(InterruptedError), batches_by_rows(spark):
        assert spark.sparkContext.getLocalProperty(ARROW_BATCH_BYTES_KEY) == str(
            2**31 - 1
        )
        raise InterruptedError("made-up failure")
    assert spark.sparkContext.getLocalProperty(ARROW_BATCH_BYTES_KEY) is None
