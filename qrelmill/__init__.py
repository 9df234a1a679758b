"""Spark jobs that build, maintain and use the evaluation data of a media search service."""

__version__ = "0.1.0"
