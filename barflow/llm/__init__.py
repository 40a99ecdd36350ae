"""Prepare a text corpus for training language models: extract, filter, deduplicate, score, index and pack it.

Each operator documents its input columns and ignores all others, regardless of their names.
"""

from barflow.cluster import register_pickle_by_value

# Classes are pickled with all their methods, so the shared helpers they call must be pickled by value too.
register_pickle_by_value("barflow")
