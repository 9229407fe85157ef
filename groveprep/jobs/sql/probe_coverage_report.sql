WITH probe AS (
    SELECT tree_id,
           CAST(round_even(epoch_us(datetime) / 1800000000.0, 0) AS BIGINT) AS slot
    FROM vol_water_content
    WHERE coalesce(vmc_10 <> -1, false) AND coalesce(vmc_30 <> -1, false)
      AND coalesce(vmc_50 <> -1, false) AND coalesce(vmc_70 <> -1, false)
),
slots AS (SELECT DISTINCT tree_id, slot FROM probe),
gaps AS (SELECT tree_id, slot, slot - lag(slot) OVER (PARTITION BY tree_id ORDER BY slot) - 1 AS gap FROM slots)
SELECT tree_id, make_timestamp(min(slot) * 1800000000) AS first_slot, make_timestamp(max(slot) * 1800000000) AS last_slot,
       count(*) AS slots_covered, max(slot) - min(slot) + 1 AS slots_expected, coalesce(max(gap), 0) AS longest_gap_slots
FROM gaps GROUP BY tree_id
