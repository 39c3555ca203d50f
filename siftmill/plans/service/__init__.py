"""Reports on the prediction service's request log."""
