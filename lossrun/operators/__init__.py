"""DataFrame transforms of the report pipeline."""
