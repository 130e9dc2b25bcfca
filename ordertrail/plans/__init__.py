"""Batch jobs that build and maintain the event store and the fact tables."""
