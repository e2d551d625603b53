"""Tests for settings defaults, overrides and validation."""

import pytest

from tillcast.config import DEFAULTS, Bounds, load_settings


def load_settings_from_text(tmp_path, text):
    path = tmp_path / "settings.yaml"
    path.write_text(text)
    return load_settings(path)


def test_file_overrides_only_specified_keys(tmp_path):
    settings = load_settings_from_text(
        tmp_path, "features: {lags: [2, 50]}\ncontract: {ranges: {sales: {max: 5}}}"
    )
    assert settings.features.lags == (2, 50)
    assert settings.features.lookback == 50
    assert settings.features.rolling_windows == DEFAULTS.features.rolling_windows
    assert settings.contract.ranges == {"sales": Bounds(max=5)}
    assert settings.training == DEFAULTS.training


def test_empty_file_loads_defaults(tmp_path):
    assert load_settings_from_text(tmp_path, "") == DEFAULTS


def test_converts_leaf_limit_to_tree_depth():
    assert [preset.depth for preset in DEFAULTS.presets.values()] == [6, 5]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("feature: {lags: [1]}", "feature"),
        ("features: {lag: [1]}", "lag"),
        ("features: {lags: [0]}", "at least 1"),
        ("training: {test_size: 0.95}", "leave rows to train on"),
        ("presets: {odd: {trees: 1, learning_rate: 1, seed: 1}}", "max_depth"),
        ("forecast: {interval_levels: [80]}", "interval_levels"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_settings_from_text(tmp_path, text)
