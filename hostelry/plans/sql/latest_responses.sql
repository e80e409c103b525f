-- Newest response per task and provider.
SELECT task_id, provider_id, id AS response_id, action, created_at FROM task_responses
QUALIFY row_number() OVER (PARTITION BY task_id, provider_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1
