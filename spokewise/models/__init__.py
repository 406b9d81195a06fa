"""Regression, forecasting and clustering models trained on the observation history."""
