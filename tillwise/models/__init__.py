"""Training, validation, tuning and stacking of repurchase classifiers with MLlib."""
