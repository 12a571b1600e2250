-- One metadata row per item of the window's counted web page views: each value
-- from the latest event (ties: non-NULL first, then greatest), the publication
-- text from the earliest (ties: non-NULL first, then least).
WITH views AS (
  {web_page_views}
)
SELECT
  item_id,
  max({'o': event_timestamp, 'n': item_title IS NOT NULL, 'v': item_title}).v AS item_title,
  max({'o': event_timestamp, 'n': item_author IS NOT NULL, 'v': item_author}).v AS item_author,
  max({'o': event_timestamp, 'n': content_provider IS NOT NULL, 'v': content_provider}).v AS content_provider,
  max({'o': event_timestamp, 'n': CategoryName IS NOT NULL, 'v': CategoryName}).v AS CategoryName,
  max({'o': event_timestamp, 'n': created_by_username IS NOT NULL, 'v': created_by_username}).v AS created_by_username,
  max({'o': event_timestamp, 'n': tohash IS NOT NULL, 'v': tohash}).v AS tohash,
  max({'o': event_timestamp, 'n': vertical_name IS NOT NULL, 'v': vertical_name}).v AS vertical_name,
  min({'o': event_timestamp, 'n': item_publication_date IS NULL, 'v': item_publication_date}).v AS item_publication_date
FROM views
WHERE item_id IS NOT NULL
GROUP BY item_id
