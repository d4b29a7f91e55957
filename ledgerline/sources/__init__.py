"""Schema-checked table reads and versioned writes."""
