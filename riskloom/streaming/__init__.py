"""Structured Streaming versions of the jobs with continuously arriving input. Late data is never dropped."""
