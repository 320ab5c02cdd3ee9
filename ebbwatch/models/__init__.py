"""Training, tuning, saving and applying churn models with MLlib."""
