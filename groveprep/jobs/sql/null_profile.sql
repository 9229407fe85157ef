SELECT 'id' AS "column", count(*) - count(id) AS n_nulls, count(*) > count(id) AS has_nulls FROM vol_water_content
UNION ALL
SELECT 'tree_id' AS "column", count(*) - count(tree_id) AS n_nulls, count(*) > count(tree_id) AS has_nulls FROM vol_water_content
UNION ALL
SELECT 'datetime' AS "column", count(*) - count(datetime) AS n_nulls, count(*) > count(datetime) AS has_nulls FROM vol_water_content
UNION ALL
SELECT 'vmc_10' AS "column", count(*) - count(vmc_10) AS n_nulls, count(*) > count(vmc_10) AS has_nulls FROM vol_water_content
UNION ALL
SELECT 'vmc_30' AS "column", count(*) - count(vmc_30) AS n_nulls, count(*) > count(vmc_30) AS has_nulls FROM vol_water_content
UNION ALL
SELECT 'vmc_50' AS "column", count(*) - count(vmc_50) AS n_nulls, count(*) > count(vmc_50) AS has_nulls FROM vol_water_content
UNION ALL
SELECT 'vmc_70' AS "column", count(*) - count(vmc_70) AS n_nulls, count(*) > count(vmc_70) AS has_nulls FROM vol_water_content
