"""Data quality checks for the exports, the event store and the topic."""
