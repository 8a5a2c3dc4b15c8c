"""Spark-native service analytics: validate, load, model and report on equipment service extracts."""
