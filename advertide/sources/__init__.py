"""Data sources: stored tables, message topics, capture files and replayed deliveries."""
