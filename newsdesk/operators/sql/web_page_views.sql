-- Counted web page views of the refresh window (run date = latest event date,
-- window = run date and the five days before), parameters lifted to columns.
WITH bounds AS (
  SELECT max(try_strptime(event_date, '%Y%m%d'))::DATE AS as_of FROM raw_events
),
events AS (
  SELECT r.*, try_strptime(r.event_date, '%Y%m%d')::DATE AS day
  FROM raw_events r
  WHERE regexp_full_match(r.event_date, '[0-9]{8}')
),
lifted AS (
  SELECT
    e.day AS event_date, e.event_timestamp, e.user_pseudo_id,
    e.device.web_info.hostname AS hostname,
    list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    coalesce(CAST(list_filter(e.event_params, lambda p: p.key = 'item_id')[1].value.int_value AS VARCHAR),
             list_filter(e.event_params, lambda p: p.key = 'item_id')[1].value.string_value) AS item_id,
    list_filter(e.event_params, lambda p: p.key = 'item_title')[1].value.string_value AS item_title,
    list_filter(e.event_params, lambda p: p.key = 'vertical_name')[1].value.string_value AS vertical_name,
    list_filter(e.event_params, lambda p: p.key = 'createdByUsername')[1].value.string_value AS created_by_username,
    list_filter(e.event_params, lambda p: p.key = 'item_author')[1].value.string_value AS item_author,
    list_filter(e.event_params, lambda p: p.key = 'content_provider')[1].value.string_value AS content_provider,
    list_filter(e.event_params, lambda p: p.key = 'CategoryName')[1].value.string_value AS CategoryName,
    list_filter(e.event_params, lambda p: p.key = 'tohash')[1].value.string_value AS tohash,
    list_filter(e.event_params, lambda p: p.key = 'item_publication_date')[1].value.string_value AS item_publication_date,
    list_filter(e.event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
    e.device.category AS device_category,
    e.device.operating_system AS device_os,
    e.traffic_source.source AS traffic_source,
    e.traffic_source.medium AS traffic_medium
  FROM events e, bounds b
  WHERE e.property = 'main' AND e.event_name = 'page_view'
    AND e.day BETWEEN b.as_of - 5 AND b.as_of
)
SELECT * FROM lifted
WHERE (hostname IS NULL OR (ends_with(hostname, 'example.com') AND NOT regexp_matches(hostname, 'demo|dev')))
  AND NOT regexp_matches(coalesce(page_location, ''), 'mail|Mail|friends|mobile=1|hamal')
