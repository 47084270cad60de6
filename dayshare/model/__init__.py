"""Gradient-boosted tree model for predicting daily phase, built on Spark MLlib."""
