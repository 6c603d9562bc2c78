"""Health checks for the ingestion pipeline, from the feed connections to the Kafka topic."""
