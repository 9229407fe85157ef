SELECT CASE WHEN id % 2 = 0 THEN id END AS id, tree_id, datetime, vmc_10, vmc_30, vmc_50, vmc_70,
       CASE WHEN id % 2 = 1 THEN 3.0 END AS treatment
FROM vol_water_content
