"""Tests for size limits on the strips loaded into Python memory to compute Kendall's tau."""

from __future__ import annotations

import pytest

from panelforge.operators.concordance import _choose_strip_count


@pytest.mark.parametrize("cells", [10**7, 10**8, 3 * 10**9])
def test_strip_size_is_at_most_250k_cells(spark, cells):
    assert cells / _choose_strip_count(spark, cells) <= 250_000


def test_strip_size_scales_with_sqrt_of_cell_count_for_large_inputs(spark):
    assert 10**10 / _choose_strip_count(spark, 10**10) == 4 * 10**5
