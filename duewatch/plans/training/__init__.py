"""Training data preparation and model training jobs."""
