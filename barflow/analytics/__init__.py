"""Read-only analytics that compute exact metrics from the price history."""
