"""Preprocessing, classifiers, hyperparameter tuning and model persistence."""
