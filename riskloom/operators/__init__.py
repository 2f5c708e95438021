"""Skew-tolerant DataFrame operators, parameterized by keys and columns."""
