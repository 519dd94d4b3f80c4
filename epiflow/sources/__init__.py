"""Readers for the event tables, broker envelopes and text logs."""
