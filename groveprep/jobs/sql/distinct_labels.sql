SELECT DISTINCT CAST(date AS DATE) AS date, tree_id, avg_swp, treatment
FROM tree_swp
