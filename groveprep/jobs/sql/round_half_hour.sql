SELECT id, datetime,
       make_timestamp(CAST(round_even(epoch_us(datetime) / 1800000000.0, 0) AS BIGINT) * 1800000000) AS rounded
FROM vol_water_content
