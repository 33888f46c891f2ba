"""Segmentation and prediction models. Predictions are returned alongside the actual outcomes."""
