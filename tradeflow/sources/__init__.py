"""Data sources and sinks: topics, directories, warehouse tables and scratch storage."""
