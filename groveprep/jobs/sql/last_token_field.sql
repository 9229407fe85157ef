SELECT DISTINCT tree_id, string_split(tree_id, '_')[-1] AS field_id
FROM vol_water_content
