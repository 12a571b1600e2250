-- Exact views, distinct users (non-NULL, non-empty) and distinct user+session
-- texts per date and platform over the window, all page types.
WITH bounds AS (
  SELECT max(try_strptime(event_date, '%Y%m%d'))::DATE AS as_of FROM raw_events
),
events AS (
  SELECT r.*, try_strptime(r.event_date, '%Y%m%d')::DATE AS day,
    list_filter(r.event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
    list_filter(r.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
  FROM raw_events r
  WHERE regexp_full_match(r.event_date, '[0-9]{8}')
),
views AS (
  SELECT e.day AS event_date,
    CASE WHEN e.property = 'main' AND e.event_name = 'page_view' THEN 'Web'
         WHEN e.property = 'main' AND e.event_name = 'screen_view' THEN 'Main_App'
         WHEN e.property = 'sport' AND e.event_name = 'screen_view' THEN 'Sport_App' END AS platform,
    e.user_pseudo_id, e.ga_session_id, e.device.web_info.hostname AS hostname, e.page_location
  FROM events e, bounds b
  WHERE e.day BETWEEN b.as_of - 5 AND b.as_of
)
SELECT event_date, platform, count(*) AS total_views,
  count(DISTINCT CASE WHEN user_pseudo_id <> '' THEN user_pseudo_id END) AS unique_users,
  count(DISTINCT user_pseudo_id || CAST(ga_session_id AS VARCHAR)) AS unique_sessions
FROM views
WHERE platform IS NOT NULL
  AND (platform <> 'Web' OR (
        (hostname IS NULL OR (ends_with(hostname, 'example.com') AND NOT regexp_matches(hostname, 'demo|dev')))
        AND NOT regexp_matches(coalesce(page_location, ''), 'mail|Mail|friends|mobile=1|hamal')))
GROUP BY event_date, platform
