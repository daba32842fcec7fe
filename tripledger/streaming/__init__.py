"""Structured Streaming consumers. Each keeps its tables and its checkpoint in one store."""
