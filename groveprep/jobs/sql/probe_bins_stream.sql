WITH probe AS (
    SELECT tree_id,
           CAST(datetime AS DATE) AS date,
           make_timestamp(CAST(round_even(epoch_us(datetime) / 1800000000.0, 0) AS BIGINT) * 1800000000) AS datetime,
           CASE WHEN isnan(vmc_10) THEN NULL ELSE vmc_10 END AS vmc_10, CASE WHEN isnan(vmc_30) THEN NULL ELSE vmc_30 END AS vmc_30, CASE WHEN isnan(vmc_50) THEN NULL ELSE vmc_50 END AS vmc_50, CASE WHEN isnan(vmc_70) THEN NULL ELSE vmc_70 END AS vmc_70,
           CASE WHEN tree_id = '3_2_0' THEN '1' ELSE '3' END AS treatment,
           string_split(tree_id, '_')[-1] AS field_id,
           datetime AS raw_datetime, id
    FROM vol_water_content
    WHERE coalesce(vmc_10 <> -1, false) AND coalesce(vmc_30 <> -1, false) AND coalesce(vmc_50 <> -1, false) AND coalesce(vmc_70 <> -1, false)
)
SELECT tree_id, make_timestamp(CAST(floor(epoch_us(datetime) / 14400000000.0) AS BIGINT) * 14400000000) AS datetime,
       count(*) AS n, avg(vmc_10) AS vmc_10, avg(vmc_30) AS vmc_30, avg(vmc_50) AS vmc_50, avg(vmc_70) AS vmc_70
FROM probe GROUP BY ALL
