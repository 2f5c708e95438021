"""The study's analyses as DataFrame transformations. None of them modifies a table."""
