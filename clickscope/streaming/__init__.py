"""Streaming jobs over an arriving impression log."""
