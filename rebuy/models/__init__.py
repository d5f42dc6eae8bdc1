"""Classifiers on Spark ML: settings of the built-in estimators, Real
AdaBoost, importance-based feature selection, grid search and stacking."""
