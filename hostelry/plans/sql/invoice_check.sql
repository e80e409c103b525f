-- Vendor invoices against earlier ones and agreed quotes.
WITH i AS (
  SELECT id, invoice.vendor_id AS vendor, invoice.amount AS amount, invoice.issued_date AS issued,
         list_distinct(coalesce(invoice.tasks, [])) AS tasks FROM portal_records WHERE kind = 'invoice'
), x AS (SELECT id, vendor, issued, unnest(tasks) AS task FROM i), q AS (
  SELECT provider_id, task_id, quoted_price FROM task_proposals WHERE status = 'accepted'
  QUALIFY row_number() OVER (PARTITION BY provider_id, task_id ORDER BY created_at DESC, id DESC) = 1
), y AS (
  SELECT x.id, x.task, q.task_id IS NULL AS unquoted, q.quoted_price, row_number() OVER (PARTITION BY vendor, task ORDER BY issued NULLS LAST, id) > 1
         AND vendor IS NOT NULL AS again
  FROM x LEFT JOIN q ON q.provider_id = x.vendor AND q.task_id = x.task
)
SELECT i.id AS invoice_id, vendor AS vendor_id, count(task) AS tasks, count(*) FILTER (again) AS rebilled, count(*) FILTER (task IS NOT NULL AND unquoted) AS unquoted,
       CAST(coalesce(sum(quoted_price), 0) AS DECIMAL(18,2)) AS agreed, CAST(amount - coalesce(sum(quoted_price), 0) AS DECIMAL(18,2)) AS excess
FROM i LEFT JOIN y ON y.id = i.id GROUP BY i.id, vendor, amount
