SELECT feed, material_id, count(*) AS approx_lines, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_lines
FROM ${feed_lines}
WHERE active AND material_id IS NOT NULL
GROUP BY feed, material_id
QUALIFY approx_lines * 200 >= feed_lines
