"""Structured Streaming jobs over the event topic (or files of landed envelopes)."""
