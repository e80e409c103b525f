"""Report jobs: revenue, occupancy, KPIs, front desk, tasks, staff, vendors and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import instant
from ..operators import approx, billing
from ..operators import reports as rp
from ..operators.forms import records_of
from ..sources.tables import Tables


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Room revenue, bookings and average rate per booking day."""
    t = Tables(spark, root)
    return rp.daily_revenue(t.guest_orders, t.catalog)


def occupancy_metrics(spark: SparkSession, root: str, total_rooms: int = 250) -> DataFrame:
    """Nightly occupancy, ADR and RevPAR."""
    t = Tables(spark, root)
    return rp.occupancy(t.guest_orders, t.catalog, total_rooms)


def occupancy_calendar(spark: SparkSession, root: str, total_rooms: int = 250) -> DataFrame:
    """Occupancy, ADR and RevPAR by month and by night, nights without guests included."""
    t = Tables(spark, root)
    return rp.occupancy_calendar(t.guest_orders, t.catalog, total_rooms)


def revenue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by channel and source with subtotals and total."""
    t = Tables(spark, root)
    return rp.revenue_breakdown(t.guest_orders, t.catalog)


def kpi_changes(spark: SparkSession, root: str, as_of: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """KPIs over 7 / 30 / 90 / 365 days against the period before."""
    t = Tables(spark, root)
    return rp.kpi_changes(t.guest_orders, t.catalog, t.complaints, instant(as_of))


def operations_snapshot(spark: SparkSession, root: str, day: str = "2026-03-01", total_rooms: int = 250
                        ) -> DataFrame:
    """Front-desk snapshot of one day."""
    return rp.operations_snapshot(Tables(spark, root).guest_orders, dt.date.fromisoformat(day), total_rooms)


def task_completion_report(spark: SparkSession, root: str) -> DataFrame:
    """Task completions by creation month and by category."""
    return rp.task_completion_report(Tables(spark, root).tasks)


def overdue_report(spark: SparkSession, root: str, as_of: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Overdue tasks by category and priority."""
    return rp.overdue_report(Tables(spark, root).tasks, instant(as_of))


def staff_performance(spark: SparkSession, root: str, month: str = "2026-05-01") -> DataFrame:
    """Per internal worker completions, rate, hours and trend."""
    t = Tables(spark, root)
    return rp.staff_performance(t.todo_list, t.user_profiles, dt.date.fromisoformat(month))


def vendor_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per external provider completions, quote speed and acceptance."""
    t = Tables(spark, root)
    return rp.vendor_performance(t.task_proposals, t.tasks, t.todo_list, t.user_profiles)


def complaint_resolution_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far complaints of each type get."""
    t = Tables(spark, root)
    return rp.complaint_funnel(t.complaints, t.tasks, t.task_responses, t.todo_list)


def provider_response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours to first response per provider."""
    t = Tables(spark, root)
    return rp.provider_latency(t.task_responses, t.tasks)


def manager_workload(spark: SparkSession, root: str) -> DataFrame:
    """Notifications, tasks, quotes and acknowledgements per manager."""
    t = Tables(spark, root)
    return rp.manager_workload(t.user_profiles, t.notifications, t.tasks, t.task_proposals, t.app_actions)


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active accounts per day."""
    return approx.daily_active_users(Tables(spark, root).app_actions)


def distinct_guests_by_channel_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ordering guests per channel and month."""
    return approx.distinct_guests_by_channel(Tables(spark, root).guest_orders)


def response_time_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of first-response hours per task category."""
    t = Tables(spark, root)
    return approx.response_time_percentiles(t.tasks, t.task_responses)


def provider_workload(spark: SparkSession, root: str, as_of: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Open and overdue todos, open quotes and recent responses per service provider."""
    t = Tables(spark, root)
    return rp.provider_workload(t.user_profiles, t.todo_list, t.task_proposals, t.task_responses, instant(as_of))


def complaint_backlog_aging(spark: SparkSession, root: str, as_of: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Unresolved complaints by type and age bucket."""
    return rp.complaint_backlog(Tables(spark, root).complaints, instant(as_of))


def trending_tags(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Tags carried by the most blog posts."""
    return rp.trending_tags(records_of(Tables(spark, root).portal_records, "post", "id"), k)


def vendor_accounts(spark: SparkSession, root: str, as_of: str = "2026-06-01T00:00:00Z", quote_valid_days: int = 30) -> DataFrame:
    """Per vendor: invoice amounts by state, distinct tasks billed, and pending quotes still valid."""
    t = Tables(spark, root)
    return rp.vendor_accounts(records_of(t.portal_records, "invoice", "id"), t.task_proposals, instant(as_of), quote_valid_days)


def room_availability(spark: SparkSession, root: str) -> DataFrame:
    """Rooms booked and left per room type and night."""
    t = Tables(spark, root)
    return rp.room_availability(t.guest_orders, t.catalog)


def invoice_check(spark: SparkSession, root: str) -> DataFrame:
    """Tasks billed twice or without an agreed quote, and amounts above the agreed prices, per vendor invoice."""
    t = Tables(spark, root)
    return billing.check_invoices(records_of(t.portal_records, "invoice", "invoice_id"), t.task_proposals)
