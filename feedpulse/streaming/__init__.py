"""Structured Streaming versions of the 15-minute slot monitor."""
