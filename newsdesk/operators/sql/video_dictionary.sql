-- Title and author (else provider) per video item, from the item's latest
-- event date in the window (ties: non-NULL first, then greatest).
WITH bounds AS (
  SELECT max(try_strptime(event_date, '%Y%m%d'))::DATE AS as_of FROM raw_events
),
plays AS (
  SELECT try_strptime(r.event_date, '%Y%m%d')::DATE AS event_date,
    coalesce(CAST(list_filter(r.event_params, lambda p: p.key = 'item_id')[1].value.int_value AS VARCHAR),
             list_filter(r.event_params, lambda p: p.key = 'item_id')[1].value.string_value) AS item_id,
    list_filter(r.event_params, lambda p: p.key = 'item_title')[1].value.string_value AS item_title,
    coalesce(list_filter(r.event_params, lambda p: p.key = 'item_author')[1].value.string_value,
             list_filter(r.event_params, lambda p: p.key = 'content_provider')[1].value.string_value) AS author,
    r.device.web_info.hostname AS hostname
  FROM raw_events r, bounds b
  WHERE r.property = 'main' AND r.event_name = 'Video' AND regexp_full_match(r.event_date, '[0-9]{8}')
    AND try_strptime(r.event_date, '%Y%m%d')::DATE BETWEEN b.as_of - 5 AND b.as_of
)
SELECT item_id,
  max({'o': event_date, 'n': item_title IS NOT NULL, 'v': item_title}).v AS item_title,
  max({'o': event_date, 'n': author IS NOT NULL, 'v': author}).v AS item_author_provider
FROM plays
WHERE item_id IS NOT NULL
  AND (hostname IS NULL OR (ends_with(hostname, 'example.com') AND NOT regexp_matches(hostname, 'demo|dev')))
GROUP BY item_id
