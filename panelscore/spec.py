"""Column names, feature lists and label tables shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# The six indicator columns of the wide panel, in their fixed feature order.
FEATURES: tuple[str, ...] = (
    "gdp_per_capita_usd",
    "gdp_growth_pct",
    "life_expectancy",
    "school_enrollment_pct",
    "control_of_corruption",
    "trade_pct_gdp",
)

# The rescoring preset: every feature except the corruption indicator.
FIVE_FEATURES: tuple[str, ...] = tuple(f for f in FEATURES if f != "control_of_corruption")

# Segment names by ordered cluster id 0-4 (lowest mean score first).
SEGMENT_NAMES: tuple[str, ...] = (
    "Fragile States",
    "Developing Nations",
    "Transition Economies",
    "Emerging Economies",
    "High-Income Stable",
)

# Completeness report column for each feature, in feature order.
MISSING_COLUMNS: dict[str, str] = {
    "gdp_per_capita_usd": "missing_gdp_pc",
    "gdp_growth_pct": "missing_gdp_growth",
    "life_expectancy": "missing_life_exp",
    "school_enrollment_pct": "missing_school",
    "control_of_corruption": "missing_corruption",
    "trade_pct_gdp": "missing_trade",
}

# Area code of the world aggregate, which the catalogue load leaves out.
WORLD_CODE = "XWO"
# Region id that marks an aggregate in the area catalogue.
AGGREGATE_REGION_ID = "NA"

# Years the star schema's year dimension spans.
FIRST_YEAR = 2013
LAST_YEAR = 2022

KMEANS_K = 5
KMEANS_SEED = 42
KMEANS_STARTS = 10


@dataclass(frozen=True)
class PanelSpec:
    """Names the entity, display name, period and feature columns of a panel."""

    entity: str = "country_code"
    name: str = "country_name"
    period: str = "year"
    features: tuple[str, ...] = FEATURES

    def with_features(self, features: tuple[str, ...]) -> "PanelSpec":
        return PanelSpec(self.entity, self.name, self.period, tuple(features))

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.period]


DEFAULT_SPEC = PanelSpec()
