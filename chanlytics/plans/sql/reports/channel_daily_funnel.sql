SELECT CASE WHEN e.engaged THEN e.log_date ELSE s.log_date END AS log_date,
    CASE WHEN e.engaged THEN e.channel_key ELSE s.channel_key END AS channel_key,
    e.views, e.engagement, e.videos, e.new_videos,
    coalesce(s.revenue, 0.0) AS revenue, coalesce(s.orders, 0) AS orders
FROM (
    SELECT log_date, channel_key, CAST(sum(daily_views) AS BIGINT) AS views,
        CAST(sum(daily_likes + daily_comments + daily_shares + daily_saves) AS BIGINT) AS engagement,
        count(DISTINCT video_id) AS videos,
        count(DISTINCT CASE WHEN log_date = published_date THEN video_id END) AS new_videos,
        true AS engaged
    FROM daily GROUP BY ALL
) e
FULL OUTER JOIN (
    SELECT log_date, channel_key, sum(revenue) AS revenue, CAST(sum(orders) AS BIGINT) AS orders
    FROM sales GROUP BY ALL
) s ON e.log_date = s.log_date AND e.channel_key = s.channel_key
