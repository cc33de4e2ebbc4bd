"""Build a monthly shop-item feature table from raw retail sales and rank its features."""

from panelforge.config import Boosting, Config
from panelforge.operators.features import build_features
from panelforge.operators.panel import Panel, build_panel
from panelforge.session import get_session
from panelforge.sources.inputs import InputPaths, Inputs

__all__ = [
    "Boosting",
    "Config",
    "InputPaths",
    "Inputs",
    "Panel",
    "build_features",
    "build_panel",
    "get_session",
]
