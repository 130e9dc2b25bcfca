"""Time-dependent jobs with `as_of` pinned to the accounting cutoff.

By default these jobs use the current time. Pinning it makes their results reproducible and
consistent with their SQL definitions.
"""

from functools import partial, update_wrapper

from ordertrail.audits import exports
from ordertrail.defaults import CUTOFF_TIME
from ordertrail.plans import end_to_end, validation
from ordertrail.reports import customers, event_reads, lifecycle, products


def _bind_closing_time(job):
    return update_wrapper(partial(job, as_of=CUTOFF_TIME), job)


audit_lifecycle_times = _bind_closing_time(exports.audit_lifecycle_times)
customer_cohort_retention = _bind_closing_time(customers.customer_cohort_retention)
daily_revenue_trend = _bind_closing_time(products.daily_revenue_trend)
exports_to_dashboard = _bind_closing_time(end_to_end.exports_to_dashboard)
latest_events_per_type = _bind_closing_time(event_reads.latest_events_per_type)
order_funnel_by_month = _bind_closing_time(lifecycle.order_funnel_by_month)
stage_durations_by_state = _bind_closing_time(lifecycle.stage_durations_by_state)
validate_order_events = _bind_closing_time(validation.validate_order_events)
validation_report = _bind_closing_time(validation.validation_report)
