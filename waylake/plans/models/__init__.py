"""Prediction and planning models based on historical trips."""
