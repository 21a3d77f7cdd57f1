SELECT channel_key, editor_name, period_start, period_type, actual_videos, target_videos,
    CASE WHEN actual_videos >= target_videos THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT channel_key, editor_name, CAST(date_trunc('week', published_date) AS DATE) AS period_start,
        'WEEKLY' AS period_type, CAST(count(*) AS BIGINT) AS actual_videos, 4 AS target_videos
    FROM (SELECT DISTINCT video_id, channel_key, editor_name, published_date FROM stats WHERE published_date IS NOT NULL)
    GROUP BY ALL
    UNION ALL
    SELECT channel_key, editor_name, CAST(date_trunc('month', published_date) AS DATE) AS period_start,
        'MONTHLY' AS period_type, CAST(count(*) AS BIGINT) AS actual_videos, 16 AS target_videos
    FROM (SELECT DISTINCT video_id, channel_key, editor_name, published_date FROM stats WHERE published_date IS NOT NULL)
    GROUP BY ALL
)
