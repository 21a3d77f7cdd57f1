SELECT channel_key, editor_name, period_type, count(*) AS periods,
    count(*) FILTER (WHERE status = 'PASS') AS passes,
    count(*) FILTER (WHERE status = 'PASS') * 100.0 / count(*) AS pass_rate
FROM (
    SELECT channel_key, editor_name, period_type,
        CASE WHEN actual_videos >= target_videos THEN 'PASS' ELSE 'FAIL' END AS status
    FROM (
        SELECT channel_key, editor_name, 'WEEKLY' AS period_type, count(*) AS actual_videos, 4 AS target_videos
        FROM (SELECT DISTINCT video_id, channel_key, editor_name, published_date FROM stats WHERE published_date IS NOT NULL)
        GROUP BY channel_key, editor_name, date_trunc('week', published_date)
        UNION ALL
        SELECT channel_key, editor_name, 'MONTHLY', count(*), 16
        FROM (SELECT DISTINCT video_id, channel_key, editor_name, published_date FROM stats WHERE published_date IS NOT NULL)
        GROUP BY channel_key, editor_name, date_trunc('month', published_date)
    )
)
GROUP BY ALL
