"""Table sources and sinks: schemas, extracts, the versioned store and scratch space."""
