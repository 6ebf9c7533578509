"""Forecasting, segmentation and scoring models trained on warehouse data."""
