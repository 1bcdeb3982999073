"""Structured Streaming monitors over the fact and the landing feed."""
