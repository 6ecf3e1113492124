"""Learned load models: boosted trees on the feature table, and quantile networks on a week of load.

The trees use the previous hour's load as a feature, so their test error is a one-hour-ahead metric. It must
not be compared with 48-hour forecasts; use :mod:`wattloom.models.recursive` for a comparable forecast.
"""
