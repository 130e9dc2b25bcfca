"""Storage layer: Parquet tables, the event store and external document stores."""
