"""The research study pipeline, from data cleaning to forecasting."""
