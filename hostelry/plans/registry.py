"""Name -> job index, used by the command line and the test suite."""

from __future__ import annotations

from . import access, attachments, commerce, forms, guests, quality, reports, workflow

JOBS = {
    # orders and checkout
    "cart_totals": commerce.cart_totals,
    "stay_quotes": commerce.stay_quotes,
    "booking_pricing": commerce.booking_pricing,
    "dining_pricing": commerce.dining_pricing,
    "event_order_pricing": commerce.event_order_pricing,
    "shop_order_pricing": commerce.shop_order_pricing,
    "travel_order_pricing": commerce.travel_order_pricing,
    "order_receipts": commerce.order_receipts,
    "checkout_validation": commerce.checkout_validation,
    "checkout_pricing": commerce.checkout_pricing,
    "offer_application": commerce.offer_application,
    "daypart_tags": commerce.daypart_tags,
    "stay_folios": commerce.stay_folios,
    # workflow listings
    "assignee_directory": workflow.assignee_directory,
    "assignee_resolution": forms.assignee_resolution,
    "open_complaints": workflow.open_complaints,
    "task_search": workflow.task_search,
    "provider_todo_board": workflow.provider_todo_board,
    "task_details": workflow.task_details,
    "unresponded_tasks": workflow.unresponded_tasks,
    "active_proposals": workflow.active_proposals,
    "proposal_review_queue": workflow.proposal_review_queue,
    "latest_responses": workflow.latest_responses,
    "chat_history": workflow.chat_history,
    "recent_activity": workflow.recent_activity,
    "task_stats": workflow.task_stats,
    "negotiation_threads": workflow.negotiation_threads,
    "todo_detail_columns": workflow.todo_detail_columns,
    "progress_rates": workflow.progress_rates,
    "message_admission": workflow.message_admission,
    "notification_feed": workflow.notification_feed,
    "unread_badges": workflow.unread_badges,
    # workflow rules and snapshots
    "notification_read_marking": workflow.notification_read_marking,
    "task_creation_notices": workflow.task_creation_notices,
    "task_response_processing": workflow.task_response_processing,
    "complaint_intake": workflow.complaint_intake,
    "task_intake": forms.task_intake,
    "response_intake": forms.response_intake,
    "staff_task_preparation": forms.staff_task_preparation,
    "task_history": workflow.task_history,
    "feed_reconciliation": workflow.feed_reconciliation,
    "insert_with_defaults": workflow.insert_with_defaults,
    "complaint_acknowledgement": workflow.complaint_acknowledgement,
    "complaint_duplicates": workflow.complaint_duplicates,
    "room_issue_hotspots": workflow.room_issue_hotspots,
    "proposal_negotiation": workflow.proposal_negotiation,
    "negotiation_finalization": workflow.negotiation_finalization,
    "todo_status_rollup": workflow.todo_status_rollup,
    "profile_provisioning": workflow.profile_provisioning,
    "patch_rows": workflow.patch_rows,
    "profile_edit_coalescing": workflow.profile_edit_coalescing,
    "cascade_delete": workflow.cascade_delete,
    "registration_validation": workflow.registration_validation,
    "report_export": workflow.report_export,
    "notification_outbox": workflow.notification_outbox,
    # change feed
    "typed_table_scan": workflow.typed_table_scan,
    "negotiation_price_drift": workflow.negotiation_price_drift,
    "snapshot_upsert": workflow.snapshot_upsert,
    "idempotent_load": workflow.idempotent_load,
    "assignment_change_notices": workflow.assignment_change_notices,
    "proposal_status_notices": workflow.proposal_status_notices,
    "live_task_board_batch": workflow.live_task_board,
    "unread_counters": workflow.unread_counters,
    # guests and catalog
    "member_profiles": guests.member_profiles,
    "upcoming_birthdays": guests.upcoming_birthdays,
    "feedback_classification": guests.feedback_classification,
    "review_ranking": guests.review_ranking,
    "review_summary": guests.review_summary,
    "satisfaction_scores": guests.satisfaction_scores,
    "membership_toggles": guests.membership_toggles,
    "cart_replay": guests.cart_replay,
    "abandoned_carts": guests.abandoned_carts,
    "guest_identities": guests.guest_identities,
    "loyalty_ledger": guests.loyalty_ledger,
    "loyalty_status": guests.loyalty_status,
    "tier_changes": guests.tier_changes,
    "referral_rewards": guests.referral_rewards,
    "guest_activity_summary": guests.guest_activity_summary,
    "catalog_search": guests.catalog_search,
    "stock_levels": guests.stock_levels,
    "offer_validity": guests.offer_validity,
    "event_attendance": guests.event_attendance,
    "items_bought_together": guests.items_bought_together,
    # reports
    "daily_revenue": reports.daily_revenue,
    "room_availability": reports.room_availability,
    "occupancy_metrics": reports.occupancy_metrics,
    "occupancy_calendar": reports.occupancy_calendar,
    "revenue_breakdown": reports.revenue_breakdown,
    "kpi_changes": reports.kpi_changes,
    "operations_snapshot": reports.operations_snapshot,
    "task_completion_report": reports.task_completion_report,
    "overdue_report": reports.overdue_report,
    "staff_performance": reports.staff_performance,
    "vendor_performance": reports.vendor_performance,
    "vendor_accounts": reports.vendor_accounts,
    "invoice_check": reports.invoice_check,
    "complaint_resolution_funnel": reports.complaint_resolution_funnel,
    "provider_response_latency": reports.provider_response_latency,
    "manager_workload": reports.manager_workload,
    "provider_workload": reports.provider_workload,
    "complaint_backlog_aging": reports.complaint_backlog_aging,
    "trending_tags": reports.trending_tags,
    "daily_active_users_approx": reports.daily_active_users_approx,
    "distinct_guests_by_channel_approx": reports.distinct_guests_by_channel_approx,
    "response_time_percentiles_approx": reports.response_time_percentiles_approx,
    # quality and access
    "complaint_constraint_check": quality.complaint_constraint_check,
    "task_constraint_check": quality.task_constraint_check,
    "duplicate_key_check": quality.duplicate_key_check,
    "orphan_reference_check": quality.orphan_reference_check,
    "table_quality_audit": quality.table_quality_audit,
    "complaint_visibility": access.complaint_visibility,
    "task_visibility": access.task_visibility,
    "task_row_visibility": access.task_row_visibility,
    "access_audit": access.access_audit,
    "message_attachment_visibility": access.message_attachment_visibility,
    "write_authorization": access.write_authorization,
    "open_policy_exposure": access.open_policy_exposure,
    # attachments
    "attachment_descriptions": attachments.attachment_descriptions,
    "attachment_links": attachments.attachment_links,
    "attachment_lists": attachments.attachment_lists,
    "upload_admission": attachments.upload_admission,
    "upload_registration": forms.upload_registration,
    "video_playback": attachments.video_playback,
}
