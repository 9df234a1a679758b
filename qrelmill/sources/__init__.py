"""Data sources and sinks: input tables, files, SQL databases and the search service."""
