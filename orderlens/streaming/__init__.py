"""Structured Streaming jobs over marketplace extract files arriving in a folder."""
