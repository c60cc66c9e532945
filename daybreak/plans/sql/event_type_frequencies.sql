SELECT row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST) AS rank_no,
       event_type,
       count(*) AS row_count
FROM shop_events
GROUP BY event_type
