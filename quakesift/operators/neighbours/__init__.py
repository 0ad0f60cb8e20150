"""Exact and approximate Euclidean nearest-neighbour search within each class, without an all-pairs comparison."""

__all__ = []
