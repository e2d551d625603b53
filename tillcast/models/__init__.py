"""Training, backtesting and inference for sales forecasting models."""
