"""Boosted-tree forecasters and classifiers, with their configuration and input preprocessing."""
