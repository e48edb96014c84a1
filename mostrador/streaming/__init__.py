"""Structured Streaming jobs. Each call runs one triggered update that processes the available input and stops."""
