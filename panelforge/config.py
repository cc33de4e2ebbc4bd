"""Business rules and model settings, with defaults for the retail chain."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Duplicate shop ids: old id -> current id.
SHOP_ALIASES = {0: 57, 1: 58, 10: 11}

# Exact-match spelling fixes, applied before and after extracting the city from a shop name.
SHOP_NAME_FIXES = {'Верхний Луздень ТД "Ольмера"': 'ВерхнийЛуздень ТД "Ольмера"'}
CITY_FIXES = {"!Яврень": "Яврень"}


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for boosted regression trees. Rows and columns are resampled per tree."""

    max_depth: int = 8
    min_leaf_rows: int = 300
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    learning_rate: float = 0.3
    max_rounds: int = 1000
    patience: int = 10
    max_bins: int = 256
    seed: int = 42


@dataclass(frozen=True)
class Config:
    """Settings for sales cleaning, the train/validation/scoring split and feature lookback.

    Months are indexed from 0, starting at ``first_month``. Months before ``score_month`` are
    history. The last of these is held out for validation, and the first ``warmup_months`` are used
    only to compute features for later months.
    """

    min_price: float = 0.0
    max_price: float = 2690.0
    max_daily_units: float = 10.0
    max_target: float = 20.0
    shop_aliases: Mapping[int, int] = field(default_factory=SHOP_ALIASES.copy)
    shop_name_fixes: Mapping[str, str] = field(default_factory=SHOP_NAME_FIXES.copy)
    city_fixes: Mapping[str, str] = field(default_factory=CITY_FIXES.copy)
    first_month: date = date(2021, 1, 1)
    score_month: int = 34
    warmup_months: int = 12
    lags: tuple[int, ...] = (1, 2, 3, 6, 12)
    trend_months: int = 6
    trend_tolerance: float = 1e-9
    boosting: Boosting = Boosting()

    def __post_init__(self) -> None:
        if not 0 <= self.warmup_months < self.score_month:
            raise ValueError("warmup_months must lie between 0 and score_month - 1")
        if min(self.lags, default=0) < 1 or self.trend_months < 1:
            raise ValueError(
                "There must be lags, and they and trend_months must be at least 1"
            )

    @property
    def valid_month(self) -> int:
        """The validation month, which is the last month of history."""
        return self.score_month - 1

    @classmethod
    def from_toml(cls, text: str) -> Config:
        """Parse a config from TOML, using defaults for omitted settings."""
        settings = tomllib.loads(text)
        converters = {
            "shop_aliases": lambda table: {
                int(old_id): new_id for old_id, new_id in table.items()
            },
            "lags": tuple,
            "boosting": lambda table: Boosting(**table),
        }
        for name in converters.keys() & settings.keys():
            settings[name] = converters[name](settings[name])
        return cls(**settings)


DEFAULT_CONFIG = Config()
