"""Reusable DataFrame transformations. Those that trigger no action support batch and streaming."""
