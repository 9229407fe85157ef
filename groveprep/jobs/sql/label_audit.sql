WITH labels AS (
    SELECT CAST(date AS DATE) AS date, tree_id, treatment, avg_swp, count(*) AS n_rows
    FROM tree_swp
    GROUP BY ALL
),
days AS (
    SELECT DISTINCT tree_id, CAST(datetime AS DATE) AS date, CASE WHEN tree_id = '3_2_0' THEN 1 ELSE 3 END AS treatment
    FROM vol_water_content
    WHERE coalesce(vmc_10 <> -1, false) AND coalesce(vmc_30 <> -1, false) AND coalesce(vmc_50 <> -1, false) AND coalesce(vmc_70 <> -1, false)
)
SELECT l.date, l.tree_id, l.treatment, l.avg_swp, l.n_rows,
       CASE WHEN l.avg_swp IS NULL OR isnan(l.avg_swp) THEN 'no_value'
            WHEN l.avg_swp < -2.0 THEN 'outlier'
            WHEN d.tree_id IS NULL THEN 'no_readings'
            WHEN l.treatment IS DISTINCT FROM d.treatment THEN 'other_treatment'
            ELSE 'used' END AS fate
FROM labels l
LEFT JOIN days d ON d.tree_id = l.tree_id AND d.date = l.date
