"""Column expressions shared by the operators."""

from cobuy.functions.similarity import cosine, reaches_threshold, threshold_fraction

__all__ = ["cosine", "reaches_threshold", "threshold_fraction"]
