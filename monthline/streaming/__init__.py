"""Structured Streaming forms of the loader and of the reply monitor."""
