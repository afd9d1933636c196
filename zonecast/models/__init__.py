"""Fit, store, evaluate and apply the boosted-tree demand models."""
