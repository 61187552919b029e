"""Load raw text rows into their tables, and source extracts into two constrained data models."""
