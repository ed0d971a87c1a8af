"""Structured Streaming jobs over rating lines delivered in arrival order."""
