"""Gradient-boosted load models: training, persistence, explainability, backtesting and registration."""
