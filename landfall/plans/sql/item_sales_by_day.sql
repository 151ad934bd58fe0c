SELECT event_date, sku, count(DISTINCT event_id) AS orders, CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT user_id) AS buyers
FROM (
    SELECT event_date, event_id, user_id, json_extract_string(item, '$.sku') AS sku,
           coalesce(TRY_CAST(json_extract_string(item, '$.qty') AS BIGINT), 0) AS qty
    FROM (SELECT *, unnest(CAST(json_extract(line, '$.items') AS JSON[])) AS item FROM valid_first
          WHERE event_norm = 'purchase' AND json_type(line, '$.items') = 'ARRAY')
) WHERE sku IS NOT NULL GROUP BY 1, 2
