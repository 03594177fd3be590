"""Data sources and sinks: files, databases, topics, stores and model folders."""
