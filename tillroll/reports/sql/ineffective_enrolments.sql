WITH signed_up AS (
    SELECT store_id, i.company_id,
           CASE WHEN option_status IS DISTINCT FROM 'Valid' THEN 'option_not_valid'
                WHEN (o.company_id = i.company_id) IS NOT TRUE THEN 'wrong_company'
                WHEN (TIMESTAMP '2024-05-15' BETWEEN valid_from AND valid_to) IS NOT TRUE THEN 'option_not_in_effect'
                WHEN (i.active AND TIMESTAMP '2024-05-15' BETWEEN end_sell_at AND end_at) IS NOT TRUE
                    THEN 'initiative_not_running'
                ELSE 'no_category_configured'
           END AS reason
    FROM store_option o
    JOIN initiative i USING (initiative_id)
    JOIN type_code t ON t.type_id = i.type_id AND t.kind = 'initiative' AND t.code = '00017' AND t.active
    JOIN type_code s ON s.type_id = i.subtype_id AND s.kind = 'initiative_subtype' AND s.code = '00015' AND s.active
    WHERE o.active AND store_id IS NOT NULL
),
opted_in AS (SELECT store_id, company_id FROM ${effective_opt_ins} JOIN ${cutoff_config} USING (category_id))
SELECT store_id, company_id, count(*) AS options, array_to_string(list_sort(list(DISTINCT reason)), ',') AS reasons
FROM signed_up ANTI JOIN opted_in USING (store_id, company_id)
GROUP BY store_id, company_id
