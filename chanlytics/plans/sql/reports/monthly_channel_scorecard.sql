SELECT e.channel_key, e.month_start, views, engagement, new_videos, coalesce(s.revenue, 0.0) AS revenue,
    coalesce(s.orders, 0) AS orders
FROM (
    SELECT channel_key, CAST(date_trunc('month', log_date) AS DATE) AS month_start,
        CAST(sum(daily_views) AS BIGINT) AS views,
        CAST(sum(daily_likes + daily_comments + daily_shares + daily_saves) AS BIGINT) AS engagement,
        count(DISTINCT CASE WHEN log_date = published_date THEN video_id END) AS new_videos
    FROM daily WHERE log_date IS NOT NULL AND channel_key IS NOT NULL GROUP BY ALL
) e
LEFT JOIN (
    SELECT channel_key, CAST(date_trunc('month', log_date) AS DATE) AS month_start, sum(revenue) AS revenue,
        CAST(sum(orders) AS BIGINT) AS orders
    FROM sales WHERE log_date IS NOT NULL AND channel_key IS NOT NULL GROUP BY ALL
) s ON s.channel_key = e.channel_key AND s.month_start = e.month_start
