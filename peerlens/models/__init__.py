"""Anomaly detectors, classifiers, hyperparameter tuning and model explanation."""
