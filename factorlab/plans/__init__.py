"""Whole jobs built from the operators: training, evaluation, comparison, recommendation."""
