"""Forecasting many monthly series at once with a distributed hyperparameter search."""
