"""Fare models with MLlib: features, scaling, linear and forest regressions,
evaluation, diagnostics, run logging and model persistence."""
