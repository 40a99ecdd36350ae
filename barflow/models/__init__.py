"""Statistical and approximate models, evaluated on held-out data rather than against exact expected results."""
