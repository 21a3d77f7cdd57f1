SELECT month_start, CAST(rank AS INTEGER) AS rank, editor_name, viral_score, new_videos FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY viral_score DESC, editor_name) AS rank
    FROM (
        SELECT CAST(date_trunc('month', log_date) AS DATE) AS month_start, editor_name,
            CAST(sum(viral_score) AS BIGINT) AS viral_score, CAST(sum(new_videos) AS BIGINT) AS new_videos
        FROM (
            SELECT log_date, channel_key, editor_name,
                sum(daily_views) + 5 * sum(daily_likes + daily_comments + daily_shares + daily_saves) AS viral_score,
                count(DISTINCT CASE WHEN log_date = published_date THEN video_id END) AS new_videos
            FROM daily GROUP BY ALL
        )
        WHERE log_date IS NOT NULL AND editor_name IS NOT NULL AND viral_score IS NOT NULL
        GROUP BY ALL
    )
) WHERE rank <= 5
