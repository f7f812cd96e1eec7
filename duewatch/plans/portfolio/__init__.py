"""Loan portfolio reports that do not require a model."""
