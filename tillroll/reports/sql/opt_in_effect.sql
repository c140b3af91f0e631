WITH weekly AS (FROM ${weekly_flags}),
stores AS (
    SELECT store_id, category_id, min(week_date) AS first_week,
           min(spell_from)::DATE + (6 - dayofweek(min(spell_from)))::INTEGER AS joined
    FROM weekly
    JOIN (SELECT DISTINCT category_id, company_id FROM ${cutoff_config}) USING (category_id)
    LEFT JOIN ${opt_in_spells} USING (store_id, company_id)
    GROUP BY store_id, category_id
), cohorts AS (
    SELECT DISTINCT category_id, joined AS join_week FROM stores
    WHERE joined <= DATE '2024-03-09' AND first_week <= joined - 56
), changes AS (
    SELECT category_id, join_week, (joined = join_week) IS TRUE AS joiner,
           count(*) FILTER (complete AND week_date - join_week BETWEEN 7 AND 56)
               - count(*) FILTER (complete AND join_week - week_date BETWEEN 7 AND 56) AS change
    FROM stores JOIN cohorts USING (category_id) JOIN weekly USING (store_id, category_id)
    WHERE first_week <= join_week - 56 AND (joined IS NULL OR joined = join_week OR joined > join_week + 56)
    GROUP BY category_id, join_week, store_id, joined
)
SELECT category_id, join_week, count(*) FILTER (joiner) AS joiners, count(*) FILTER (NOT joiner) AS controls,
       avg(change) FILTER (joiner) AS joiner_change, avg(change) FILTER (NOT joiner) AS control_change,
       joiner_change - control_change AS effect
FROM changes
GROUP BY category_id, join_week
