"""Predict review usefulness and recommend the top reviews for each business with Spark."""

__version__ = "0.1.0"
