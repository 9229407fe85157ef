WITH feed AS (
    SELECT *, CASE WHEN tree_id = '3_2_0' THEN 1 ELSE 3 END AS treatment FROM vol_water_content
    WHERE coalesce(vmc_10 <> -1, false) AND coalesce(vmc_30 <> -1, false) AND coalesce(vmc_50 <> -1, false) AND coalesce(vmc_70 <> -1, false)
),
feed_slots AS (
    SELECT tree_id, make_timestamp(CAST(round_even(epoch_us(datetime) / 1800000000.0, 0) AS BIGINT) * 1800000000) AS slot, count(*) AS n, avg(vmc_10) FILTER (NOT isnan(vmc_10)) AS vmc_10, avg(vmc_30) FILTER (NOT isnan(vmc_30)) AS vmc_30, avg(vmc_50) FILTER (NOT isnan(vmc_50)) AS vmc_50, avg(vmc_70) FILTER (NOT isnan(vmc_70)) AS vmc_70
    FROM feed GROUP BY ALL
),
export_slots AS (
    SELECT tree_id, make_timestamp(CAST(round_even(epoch_us(datetime) / 1800000000.0, 0) AS BIGINT) * 1800000000) AS slot, count(*) AS n, avg(vmc_10) FILTER (NOT isnan(vmc_10)) AS vmc_10, avg(vmc_30) FILTER (NOT isnan(vmc_30)) AS vmc_30, avg(vmc_50) FILTER (NOT isnan(vmc_50)) AS vmc_50, avg(vmc_70) FILTER (NOT isnan(vmc_70)) AS vmc_70
    FROM probe_export GROUP BY ALL
),
per_tree AS (
    SELECT tree_id, coalesce(sum(f.n), 0) AS n_feed, coalesce(sum(e.n), 0) AS n_export, count(*) FILTER (f.n > 0 AND e.n > 0) AS n_shared,
           avg(abs(f.vmc_10 - e.vmc_10)) AS diff_10, avg(abs(f.vmc_30 - e.vmc_30)) AS diff_30, avg(abs(f.vmc_50 - e.vmc_50)) AS diff_50, avg(abs(f.vmc_70 - e.vmc_70)) AS diff_70
    FROM feed_slots f FULL JOIN export_slots e USING (tree_id, slot)
    GROUP BY tree_id
),
other_days AS (
    SELECT e.tree_id, count(DISTINCT CAST(e.datetime AS DATE)) AS n
    FROM probe_export e
    JOIN (SELECT DISTINCT tree_id, treatment, CAST(datetime AS DATE) AS date FROM feed) f
      ON f.tree_id = e.tree_id AND f.date = CAST(e.datetime AS DATE) AND f.treatment <> e.treatment
    GROUP BY e.tree_id
)
SELECT p.tree_id, CAST(n_feed AS BIGINT) AS n_feed, CAST(n_export AS BIGINT) AS n_export, n_shared, diff_10, diff_30, diff_50, diff_70,
       coalesce(o.n, 0) AS n_treatment_days
FROM per_tree p
LEFT JOIN other_days o USING (tree_id)
