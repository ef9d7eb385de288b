"""Training, persistence and inference for fraud classifiers."""
