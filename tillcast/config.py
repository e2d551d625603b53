"""Typed settings, read from ``defaults.yaml`` and an optional file of overrides."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from importlib import resources
from pathlib import Path
from typing import Any

import yaml

# Aliases for Spark SQL types, so that a contract written with pandas dtypes works unchanged.
_TYPE_ALIASES = {
    "long": "bigint",
    "int64": "bigint",
    "float64": "double",
    "datetime64[ns]": "timestamp_ntz",
}


@dataclass(frozen=True)
class Bounds:
    """Inclusive lower and upper bounds; ``None`` means unbounded."""

    min: float | None = None
    max: float | None = None


@dataclass(frozen=True)
class Contract:
    """A table's required columns, Spark SQL types and value ranges. Extra columns are allowed."""

    required: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, Bounds] = field(default_factory=dict)

    def __post_init__(self) -> None:
        types = {
            name: _TYPE_ALIASES.get(dtype.lower(), dtype.lower())
            for name, dtype in self.types.items()
        }
        object.__setattr__(self, "types", types)

    @property
    def columns(self) -> list[str]:
        """The columns that are required or have a declared type."""
        return list(dict.fromkeys([*self.required, *self.types]))


@dataclass(frozen=True)
class DatasetSettings:
    """Forecast target and grain. Daily aggregation sums the target and averages ``mean_cols``."""

    target: str
    date_col: str
    group_cols: tuple[str, ...]
    categorical_cols: tuple[str, ...]
    mean_cols: tuple[str, ...]


@dataclass(frozen=True)
class FeatureSettings:
    """Calendar and history features to build, and the formats used to parse date strings."""

    date_formats: tuple[str, ...]
    date_parts: tuple[str, ...]
    lags: tuple[int, ...]
    rolling_windows: tuple[int, ...]
    rolling_statistics: tuple[str, ...]
    ewm_spans: tuple[int, ...]
    ratio_windows: tuple[int, ...]

    def __post_init__(self) -> None:
        if (
            min(
                (
                    *self.lags,
                    *self.rolling_windows,
                    *self.ewm_spans,
                    *self.ratio_windows,
                ),
                default=1,
            )
            < 1
        ):
            raise ValueError("Lags, windows and spans must be at least 1")

    @property
    def lookback(self) -> int:
        """The maximum number of preceding rows needed by the lags and rolling windows."""
        return max((*self.lags, *self.rolling_windows), default=0)


@dataclass(frozen=True)
class TrainingSettings:
    """Train/validation/test split, cross-validation folds and evaluation metrics."""

    test_size: float
    validation_size: float
    cv_folds: int
    metrics: tuple[str, ...]

    def __post_init__(self) -> None:
        if (
            min(self.test_size, self.validation_size) < 0
            or self.test_size + self.validation_size >= 1
        ):
            raise ValueError(
                "test_size and validation_size must be shares that leave rows to train on"
            )
        if self.cv_folds < 1:
            raise ValueError("cv_folds must be at least 1")


@dataclass(frozen=True)
class BoostingPreset:
    """Gradient-boosted tree hyperparameters. Tree size is limited by either depth or leaf count."""

    trees: int
    learning_rate: float
    seed: int
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 20

    def __post_init__(self) -> None:
        if (self.max_depth is None) == (self.max_leaves is None):
            raise ValueError("A preset needs exactly one of max_depth and max_leaves")

    @property
    def depth(self) -> int:
        """The depth limit. Trees grow level-wise, so ``max_leaves`` maps to the smallest depth with that many leaves."""
        return (
            self.max_depth
            if self.max_leaves is None
            else (self.max_leaves - 1).bit_length()
        )


@dataclass(frozen=True)
class SelectionSettings:
    """Random forest hyperparameters and the importance threshold for feature selection."""

    trees: int
    max_depth: int | None
    seed: int
    importance_threshold: float


@dataclass(frozen=True)
class SeasonalSettings:
    """Seasonal components and prior scales for the multiplicative trend and seasonality model."""

    weekly: bool
    yearly: bool
    seasonality_prior_scale: float
    changepoint_prior_scale: float
    min_days_weekly: int
    min_days_slope: int
    min_days_yearly: int


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon and prediction interval levels."""

    horizon_days: int
    interval_levels: tuple[float, ...]

    def __post_init__(self) -> None:
        if self.horizon_days < 1 or not all(
            0 < level < 1 for level in self.interval_levels
        ):
            raise ValueError(
                "horizon_days must be at least 1 and interval_levels between 0 and 1"
            )


@dataclass(frozen=True)
class MonitoringSettings:
    """Monitoring window and thresholds for drift, mean shift and forecast error."""

    recent_days: int
    drift_threshold: float
    shift_stds: float
    error_limits: Mapping[str, Bounds]


@dataclass(frozen=True)
class Settings:
    """Top-level settings, with one attribute per section of the configuration file."""

    dataset: DatasetSettings
    features: FeatureSettings
    contract: Contract
    training: TrainingSettings
    presets: Mapping[str, BoostingPreset]
    selection: SelectionSettings
    seasonal: SeasonalSettings
    forecast: ForecastSettings
    monitoring: MonitoringSettings


def load_settings(path: str | Path | None = None) -> Settings:
    """Load the default settings and apply any overrides from the YAML file at ``path``.

    Unknown sections and keys are rejected, so that a typo cannot silently fall back to a default.
    """
    sections = yaml.safe_load(
        resources.files("tillcast").joinpath("defaults.yaml").read_text("utf-8")
    )
    overrides = (yaml.safe_load(Path(path).read_text("utf-8")) or {}) if path else {}
    _reject_unknown_keys(Settings, overrides)
    for name, values in overrides.items():
        sections[name].update(values or {})

    for section, key in (("contract", "ranges"), ("monitoring", "error_limits")):
        sections[section][key] = _build_dataclasses(Bounds, sections[section][key])
    return Settings(
        dataset=_build_dataclass(DatasetSettings, sections["dataset"]),
        features=_build_dataclass(FeatureSettings, sections["features"]),
        contract=_build_dataclass(Contract, sections["contract"]),
        training=_build_dataclass(TrainingSettings, sections["training"]),
        presets=_build_dataclasses(BoostingPreset, sections["presets"]),
        selection=_build_dataclass(SelectionSettings, sections["selection"]),
        seasonal=_build_dataclass(SeasonalSettings, sections["seasonal"]),
        forecast=_build_dataclass(ForecastSettings, sections["forecast"]),
        monitoring=_build_dataclass(MonitoringSettings, sections["monitoring"]),
    )


def _build_dataclass(cls: type, values: Mapping[str, Any]) -> Any:
    _reject_unknown_keys(cls, values)
    return cls(
        **{
            key: tuple(value) if isinstance(value, list) else value
            for key, value in values.items()
        }
    )


def _build_dataclasses(
    cls: type, entries: Mapping[str, Mapping[str, Any]]
) -> dict[str, Any]:
    return {name: _build_dataclass(cls, values) for name, values in entries.items()}


def _reject_unknown_keys(cls: type, values: Mapping[str, Any]) -> None:
    unknown_keys = sorted(set(values) - {f.name for f in fields(cls)})
    if unknown_keys:
        raise ValueError(f"Unknown keys for {cls.__name__}: {', '.join(unknown_keys)}")


DEFAULTS = load_settings()
