"""Boosted trees trained on the feature table, plus model evaluation and feature analysis."""
