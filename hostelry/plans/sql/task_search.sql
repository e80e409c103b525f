-- Tasks containing 'faucet' (any case, literally) in title, description or id.
SELECT id, CASE WHEN status IS NULL THEN NULL ELSE
         array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
                         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS status_label
FROM tasks
WHERE coalesce(contains(lower(title), 'faucet'), false) OR coalesce(contains(lower(description), 'faucet'), false)
   OR coalesce(contains(lower(id), 'faucet'), false)
