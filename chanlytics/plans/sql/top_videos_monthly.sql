SELECT channel_key, month_start, CAST(rank AS INTEGER) AS rank, video_id, views FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_key, month_start ORDER BY views DESC, video_id) AS rank
    FROM (
        SELECT channel_key, CAST(date_trunc('month', log_date) AS DATE) AS month_start, video_id,
            CAST(sum(daily_views) AS BIGINT) AS views
        FROM daily WHERE log_date IS NOT NULL AND channel_key IS NOT NULL AND daily_views IS NOT NULL
        GROUP BY ALL
    )
) WHERE rank <= 10
