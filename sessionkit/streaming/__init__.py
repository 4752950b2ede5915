"""Structured Streaming versions of the cleaning, sessionizing and report jobs."""
