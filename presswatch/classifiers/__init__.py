"""Eight classifier families, cross-validated to measure how learnable a set of labels is.

A grid search fits every hyperparameter combination on every fold: 400 models for the full grids. Fitting them one by
one would scan the data thousands of times, so each family computes the statistics for all its models in shared scans.
"""
