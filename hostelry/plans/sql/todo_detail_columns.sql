-- Typed todo details and attachment summary.
SELECT id AS todo_id, details.category AS category, details.estimated_time AS estimated_time,
       details.payment_terms AS payment_terms, details.budget AS budget, details.timeline AS timeline,
       details.negotiation_notes AS negotiation_notes, coalesce(len(attachments), 0) AS attachment_count,
       coalesce(list_sum(list_transform(attachments, lambda a: coalesce(a.size, 0))), 0) AS attachment_bytes
FROM todo_list
