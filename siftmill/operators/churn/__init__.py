"""Training, validation, scoring and monitoring of customer churn models."""
