"""Jobs that train, validate, serve and monitor the churn model."""
