"""Batch, backfill and on-demand customer scoring with a saved model."""
