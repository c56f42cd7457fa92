"""Data sources and sinks: the landing directory, the store, wide CSV sheets and databases."""
