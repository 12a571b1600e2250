-- Screen views of both app properties in the refresh window, parameters lifted.
WITH bounds AS (
  SELECT max(try_strptime(event_date, '%Y%m%d'))::DATE AS as_of FROM raw_events
)
SELECT
  r.property,
  try_strptime(r.event_date, '%Y%m%d')::DATE AS event_date, r.event_timestamp, r.user_pseudo_id,
  list_filter(r.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  coalesce(CAST(list_filter(r.event_params, lambda p: p.key = 'item_id')[1].value.int_value AS VARCHAR),
           list_filter(r.event_params, lambda p: p.key = 'item_id')[1].value.string_value) AS item_id,
  list_filter(r.event_params, lambda p: p.key = 'item_type')[1].value.string_value AS item_type,
  list_filter(r.event_params, lambda p: p.key = 'firebase_screen_class')[1].value.string_value AS firebase_screen_class,
  list_filter(r.event_params, lambda p: p.key = 'vertical_name')[1].value.string_value AS vertical_name,
  list_filter(r.event_params, lambda p: p.key = 'tohash')[1].value.string_value AS tohash
FROM raw_events r, bounds b
WHERE r.event_name = 'screen_view' AND regexp_full_match(r.event_date, '[0-9]{8}')
  AND try_strptime(r.event_date, '%Y%m%d')::DATE BETWEEN b.as_of - 5 AND b.as_of
