"""Jobs that build repayment features from the raw source tables."""
