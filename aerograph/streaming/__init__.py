"""Structured Streaming jobs over landed extract rows."""
