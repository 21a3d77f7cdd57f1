SELECT channel_key, max(scraped_at) AS last_scraped_at, max(log_date) AS last_log_date,
    count(DISTINCT video_id) AS videos, count(*) AS rows
FROM stats GROUP BY channel_key
