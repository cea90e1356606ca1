"""Business rules and model parameters, with their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

# Order statuses that count as a sale, compared by exact string match.
SOLD_STATUSES = ("delivered", "shipped", "invoiced")

# Timestamp format of the exports, as a Spark datetime pattern.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A price above this quantile of all sold prices is a price outlier.
OUTLIER_QUANTILE = 0.999

# IQR multiplier for the outlier fences. Prices have a long upper tail,
# so the standard 1.5 would flag too many ordinary items.
FENCE_MULTIPLIER = 4.5

# Candidate forecast models. Ties in holdout error go to the model listed first.
LINEAR_REGRESSION = "LinearRegression"
RANDOM_FOREST = "RandomForest"
GRADIENT_BOOSTING = "GradientBoosting"
MODELS = (LINEAR_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)

# Monthly features available to the forecast models.
MONTH_FEATURES = ("t", "lag1", "lag2", "lag3", "rolling3", "order_count")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleanSettings:
    """Order filter, price-outlier threshold and storage options for the fact table.

    ``time_format`` is the format of order timestamps; values in any other format are treated as null.
    ``by_month`` partitions the table by purchase month. This costs an extra shuffle of the whole
    table, and pays off when it is refreshed in place or read a few months at a time.
    ``gzip_export`` compresses the table's CSV files; disable it for tools that only read plain text.
    """

    statuses: tuple[str, ...] = SOLD_STATUSES
    outlier_quantile: float = OUTLIER_QUANTILE
    by_month: bool = False
    time_format: str = TIME_FORMAT
    gzip_export: bool = True

    def __post_init__(self) -> None:
        _require(
            0 <= self.outlier_quantile <= 1, "outlier_quantile must lie between 0 and 1"
        )


@dataclass(frozen=True)
class AnomalySettings:
    """IQR fence and isolation forest parameters. ``contamination`` is the fraction of rows the forest flags."""

    fence_multiplier: float = FENCE_MULTIPLIER
    features: tuple[str, ...] = ("price", "freight_value", "revenue")
    contamination: float = 0.01
    trees: int = 100
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.fence_multiplier >= 0, "fence_multiplier must not be negative")
        _require("price" in self.features, "features must include price")
        _require(0 < self.contamination < 1, "contamination must lie between 0 and 1")
        _require(
            min(self.trees, self.sample_size) >= 1,
            "trees and sample_size must be at least 1",
        )


@dataclass(frozen=True)
class ForecastSettings:
    """Parameters for trimming, backtesting and forecasting monthly time series.

    Holdout months are predicted from their actual ``order_count``, which is unknown at forecast time.
    This leakage makes holdout errors optimistic; exclude it from ``features`` for a stricter evaluation.
    """

    horizon: int = 3
    holdout: int = 3
    incomplete_ratio: float = 0.2
    features: tuple[str, ...] = MONTH_FEATURES
    models: tuple[str, ...] = MODELS
    trees: int = 100
    boosting_depth: int = 6
    learning_rate: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            min(self.horizon, self.holdout, self.trees, self.boosting_depth) >= 1,
            "horizon, holdout, trees and boosting_depth must be at least 1",
        )
        _require(
            set() < set(self.features) <= set(MONTH_FEATURES),
            f"choose features from {MONTH_FEATURES}",
        )
        _require(
            set() < set(self.models) <= set(MODELS), f"choose models from {MODELS}"
        )


@dataclass(frozen=True)
class Settings:
    """Settings for all stages of a pipeline run."""

    clean: CleanSettings = CleanSettings()
    anomaly: AnomalySettings = AnomalySettings()
    forecast: ForecastSettings = ForecastSettings()

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Mapping[str, Any]]) -> "Settings":
        """Build settings from the defaults and per-stage overrides, such as ``{"forecast": {"horizon": 6}}``."""
        stage_types = {field.name: field.type for field in fields(cls)}
        _require(
            set(overrides) <= set(stage_types),
            f"settings belong to one of {tuple(stage_types)}",
        )

        def convert_lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
            return {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }

        return cls(
            **{
                stage: stage_types[stage](**convert_lists_to_tuples(values))
                for stage, values in overrides.items()
            }
        )
