"""Hypothesis settings that keep property-based tests deterministic across runs."""

from hypothesis import settings

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
