"""Data quality checks for the topic, the payloads and the loaded tables."""
