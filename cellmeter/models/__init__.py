"""Forecasting, risk, segmentation and recommendation models trained on archived messages."""
