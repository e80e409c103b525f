-- Catalog filter with query 'deluxe', category 'all', featured_only false.
SELECT id, channel FROM catalog
WHERE (channel IN ('dining', 'travel') AND (coalesce(contains(lower(name), 'deluxe'), false)
                                            OR coalesce(contains(lower(description), 'deluxe'), false)))
   OR channel IN ('shop', 'offers', 'events')
