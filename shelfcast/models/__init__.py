"""Forecasting models, model and hyperparameter search, and training run records."""
