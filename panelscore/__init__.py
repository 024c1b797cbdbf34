"""Spark-native scoring, segmentation and reporting for entity-by-year indicator panels.

The package turns landed indicator API pages and stored observations into a wide area-by-year
panel, fills its gaps, weights its features by principal components into a 0-100 composite
score, segments the latest year with K-Means, and serves rankings, trends, movers, profiles and
dashboard measures as Spark DataFrames.
"""

from panelscore.spec import FEATURES, FIVE_FEATURES, SEGMENT_NAMES, PanelSpec

__all__ = ["FEATURES", "FIVE_FEATURES", "SEGMENT_NAMES", "PanelSpec"]
