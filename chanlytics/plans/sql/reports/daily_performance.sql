SELECT e.log_date, e.channel_key, e.editor_name, total_views, total_engagement, total_likes, total_comments,
    total_shares, total_saves, total_views + 5 * total_engagement AS viral_score, new_videos,
    coalesce(ds.revenue, 0.0) AS revenue, coalesce(ds.leads, 0) AS leads
FROM (
    SELECT log_date, channel_key, editor_name,
        CAST(sum(daily_views) AS BIGINT) AS total_views,
        CAST(sum(daily_likes + daily_comments + daily_shares + daily_saves) AS BIGINT) AS total_engagement,
        CAST(sum(daily_likes) AS BIGINT) AS total_likes,
        CAST(sum(daily_comments) AS BIGINT) AS total_comments,
        CAST(sum(daily_shares) AS BIGINT) AS total_shares,
        CAST(sum(daily_saves) AS BIGINT) AS total_saves,
        count(DISTINCT CASE WHEN log_date = published_date THEN video_id END) AS new_videos
    FROM daily GROUP BY ALL
) e
LEFT JOIN (
    SELECT log_date, channel_key, sum(revenue) AS revenue, CAST(sum(lead_count) AS BIGINT) AS leads
    FROM sales GROUP BY ALL
) ds ON ds.log_date = e.log_date AND ds.channel_key = e.channel_key
