WITH cutoffs AS ${cutoff_config},
weeks AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-05-04', min(cutoff), INTERVAL '-7 days')) AS saturday
    FROM cutoffs
),
owed AS (
    SELECT DISTINCT quarter_code, store_id, category_id, saturday::DATE AS week_date
    FROM ${opt_in_spells}
    JOIN cutoffs USING (company_id)
    JOIN weeks ON saturday BETWEEN spell_from AND spell_to::TIMESTAMP AND cutoff <= saturday
    JOIN ${fiscal_quarters} ON saturday BETWEEN start_at AND end_at
)
SELECT quarter_code, store_id, category_id, count(*) AS owed_weeks, count(complete) AS reported_weeks,
       count(*) FILTER (complete) AS complete_weeks, complete_weeks / owed_weeks AS compliance
FROM owed LEFT JOIN ${weekly_flags} USING (store_id, category_id, week_date)
GROUP BY quarter_code, store_id, category_id
