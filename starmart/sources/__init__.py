"""Source table readers and atomic table writes."""
