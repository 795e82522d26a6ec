"""Structured Streaming jobs. Each keeps tables up to date and returns their final contents."""
