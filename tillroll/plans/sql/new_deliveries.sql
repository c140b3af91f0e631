WITH recorded AS (SELECT submitter, week_end, submitted_at, active FROM submitter_reporting WHERE active),
from_matched AS (
    SELECT DISTINCT submitter, week_end, submitted_at, active
    FROM scan_matched ANTI JOIN recorded USING (submitter, week_end, submitted_at, active)
),
recorded_since AS (FROM recorded UNION ALL FROM from_matched WHERE active)
FROM from_matched
UNION ALL
SELECT DISTINCT submitter, week_end, submitted_at, active
FROM scan_unmatched ANTI JOIN recorded_since USING (submitter, week_end, submitted_at, active)
