"""Read-only reports on runs, feeds and the data quality of the stored history."""
