-- Plays and ads per event date and item over every date: property 'main',
-- event name exactly 'Video', production hosts, no URL filter.
WITH plays AS (
  SELECT try_strptime(r.event_date, '%Y%m%d')::DATE AS event_date,
    coalesce(CAST(list_filter(r.event_params, lambda p: p.key = 'item_id')[1].value.int_value AS VARCHAR),
             list_filter(r.event_params, lambda p: p.key = 'item_id')[1].value.string_value) AS item_id,
    list_filter(r.event_params, lambda p: p.key = 'TotalAds')[1].value.int_value AS total_ads,
    r.device.web_info.hostname AS hostname
  FROM raw_events r
  WHERE r.property = 'main' AND r.event_name = 'Video'
)
SELECT event_date, item_id, count(*) AS plays, CAST(coalesce(sum(total_ads), 0) AS BIGINT) AS ads
FROM plays
WHERE hostname IS NULL OR (ends_with(hostname, 'example.com') AND NOT regexp_matches(hostname, 'demo|dev'))
GROUP BY event_date, item_id
