"""Reading, merging and publishing stored predictions."""
