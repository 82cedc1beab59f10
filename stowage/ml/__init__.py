"""Preparing training data and fitting text models with Spark ML."""
