"""Default dates for jobs, in UTC. Each can be overridden by a parameter wherever it is used."""

# Current wall-clock time. Later timestamps are treated as future-dated.
NOW = "now"

# Reporting cutoff: a fixed as-of time for metrics that must be reproducible across reruns.
CUTOFF_TIME = "2025-03-01 00:00:00"

# Snapshot date of the exports.
EXPORT_DATE = "2025-01-01"

# Models are trained on orders placed before this date and evaluated on the rest.
HOLDOUT_START = "2024-07-01"
