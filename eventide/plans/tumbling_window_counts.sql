-- Messages and distinct message ids per one-minute publish-time window.
SELECT time_bucket(INTERVAL 1 MINUTE, publish_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, publish_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS messages, count(DISTINCT msg_id) AS distinct_messages
FROM event_messages GROUP BY 1
