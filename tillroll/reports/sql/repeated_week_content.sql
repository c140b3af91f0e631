WITH deliveries AS (
    SELECT submitter, week_end, submitted_at, list_sort(list(DISTINCT (store_id, material_id))) AS content
    FROM ${feed_lines}
    WHERE active AND submitter IS NOT NULL AND week_end IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY submitter, week_end, submitted_at
)
SELECT submitter, week_end, submitted_at, len(content) AS listings,
       min(week_end) OVER (PARTITION BY submitter, content) AS original_week_end
FROM deliveries
QUALIFY week_end > original_week_end
