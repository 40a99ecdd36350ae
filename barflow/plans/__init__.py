"""Jobs that compose the operators and write to tables."""
