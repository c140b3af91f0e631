WITH RECURSIVE sent AS (
    SELECT DISTINCT submitter, store_id FROM ${feed_lines} WHERE active AND submitter IS NOT NULL
),
links AS (SELECT DISTINCT a.submitter AS near, b.submitter AS far FROM sent a JOIN sent b USING (store_id)),
reachable(submitter, peer) AS (
    SELECT submitter, submitter FROM sent
    UNION
    SELECT submitter, far FROM reachable JOIN links ON near = peer
)
SELECT r.submitter, min(peer) AS group_id, count(DISTINCT peer) AS group_submitters,
       count(DISTINCT store_id) AS group_stores
FROM reachable r JOIN sent ON sent.submitter = peer
GROUP BY ALL
