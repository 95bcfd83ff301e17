WITH l AS (SELECT block_id, 'housing_median_age' AS feature, CAST(housing_median_age AS DOUBLE) AS x FROM housing_blocks UNION ALL SELECT block_id, 'total_rooms' AS feature, CAST(total_rooms AS DOUBLE) AS x FROM housing_blocks UNION ALL SELECT block_id, 'total_bedrooms' AS feature, CAST(total_bedrooms AS DOUBLE) AS x FROM housing_blocks UNION ALL SELECT block_id, 'population' AS feature, CAST(population AS DOUBLE) AS x FROM housing_blocks UNION ALL SELECT block_id, 'households' AS feature, CAST(households AS DOUBLE) AS x FROM housing_blocks UNION ALL SELECT block_id, 'median_income' AS feature, CAST(median_income AS DOUBLE) AS x FROM housing_blocks), s AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM l GROUP BY feature)
SELECT block_id, feature, CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS scaled FROM l JOIN s USING (feature)
