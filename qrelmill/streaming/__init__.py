"""Structured Streaming jobs that keep the evaluation data current as events arrive."""
