SELECT tree_id, treatment, avg_swp, CAST(CAST(date AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR AS datetime
FROM tree_swp
