SELECT DISTINCT submitter, store_id, week_end, u.submitted_at AS unmatched_at, m.submitted_at AS resent_at,
       (epoch_us(m.submitted_at) - epoch_us(u.submitted_at)) // 1000000 AS wait_seconds
FROM scan_unmatched u JOIN scan_matched m USING (submitter, store_id, week_end)
WHERE u.active AND m.active
  AND m.submitted_at > u.submitted_at AND m.submitted_at <= u.submitted_at + INTERVAL 14 DAY
