SELECT channel_key, CAST(date_trunc('week', log_date) AS DATE) AS week_start,
    CAST(sum(daily_views) AS BIGINT) AS views,
    CAST(sum(daily_likes + daily_comments + daily_shares + daily_saves) AS BIGINT) AS engagement,
    count(DISTINCT video_id) AS videos,
    count(DISTINCT CASE WHEN log_date = published_date THEN video_id END) AS new_videos
FROM daily WHERE log_date IS NOT NULL
GROUP BY ALL
