"""Reading typed extracts and writing versioned, all-or-nothing tables."""
