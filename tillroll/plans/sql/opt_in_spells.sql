WITH covered AS (
    SELECT DISTINCT store_id, company_id, initiative_id,
           date_trunc('second', greatest(valid_from, end_sell_at)) AS since,
           date_trunc('second', least(valid_to, end_at)) AS till
    FROM ${enrolments}
    WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND end_sell_at IS NOT NULL AND end_at IS NOT NULL
      AND since <= till
),
openings AS (
    SELECT DISTINCT store_id, company_id, since FROM covered c
    WHERE NOT EXISTS (
        FROM covered e
        WHERE e.store_id = c.store_id AND e.company_id = c.company_id
          AND e.since < c.since AND e.till >= c.since - INTERVAL 1 SECOND)
)
SELECT store_id, company_id, o.since AS spell_from, strftime(max(till), '%Y-%m-%d %H:%M:%S') AS spell_to,
       count(DISTINCT initiative_id) AS initiatives
FROM covered ASOF JOIN openings o USING (store_id, company_id, since)
GROUP BY ALL
