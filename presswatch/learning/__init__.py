"""Anomaly detectors with one model per factory. Data and models both stay in DataFrames throughout."""
