"""Metrics, SLOs and alerts computed from the prediction service's call log."""
