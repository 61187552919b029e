"""Batch processing of form submissions, equivalent to applying them sequentially in id order."""
