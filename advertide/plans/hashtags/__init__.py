"""Hashtag analysis: frequency, proximity to hiring and community detection."""
