"""Learned models and forecasts built with Spark ML."""
