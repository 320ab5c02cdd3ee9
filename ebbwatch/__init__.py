"""Spark churn analytics for the activity log of a subscription service."""

__version__ = "0.1.0"
