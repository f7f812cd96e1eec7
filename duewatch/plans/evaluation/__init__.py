"""Evaluation, explainability and monitoring jobs for scores and models."""
