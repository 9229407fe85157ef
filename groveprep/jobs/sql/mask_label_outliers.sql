SELECT date, tree_id, treatment, CASE WHEN avg_swp < -2.0 THEN NULL ELSE avg_swp END AS avg_swp
FROM tree_swp
