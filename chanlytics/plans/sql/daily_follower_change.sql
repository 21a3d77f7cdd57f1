SELECT channel_key, log_date, followers,
    LAG(followers) OVER w AS previous_followers,
    followers - LAG(followers) OVER w AS change,
    CAST(log_date - LAG(log_date) OVER w AS INTEGER) AS days_since
FROM (
    SELECT channel_key, log_date, max(follower_count) AS followers FROM stats
    WHERE channel_key IS NOT NULL AND log_date IS NOT NULL AND follower_count IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY channel_key ORDER BY log_date)
