WITH deliveries AS (
    SELECT submitter, week_end, submitted_at,
           list(DISTINCT material_id || ' ' || store_id) AS pairs, list(DISTINCT store_id) AS stores
    FROM scan_matched
    WHERE COLUMNS(* EXCLUDE (active)) IS NOT NULL
    GROUP BY ALL
)
SELECT d.submitter, d.week_end, d.submitted_at, p.submitted_at AS previous_submitted_at,
       len(d.pairs) - len(list_intersect(d.pairs, p.pairs)) AS pairs_added,
       len(p.pairs) - len(list_intersect(d.pairs, p.pairs)) AS pairs_dropped,
       len(list_intersect(d.pairs, p.pairs)) AS pairs_kept,
       len(d.stores) - len(list_intersect(d.stores, p.stores)) AS stores_added,
       len(p.stores) - len(list_intersect(d.stores, p.stores)) AS stores_dropped
FROM deliveries d
ASOF JOIN deliveries p
       ON d.submitter = p.submitter AND d.week_end = p.week_end AND d.submitted_at > p.submitted_at
