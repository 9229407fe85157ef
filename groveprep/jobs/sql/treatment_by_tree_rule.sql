SELECT DISTINCT tree_id, CASE WHEN tree_id = '3_2_0' THEN '1' ELSE '3' END AS treatment
FROM vol_water_content
