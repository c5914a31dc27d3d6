"""Structured Streaming jobs over arriving sample and photo rows."""
