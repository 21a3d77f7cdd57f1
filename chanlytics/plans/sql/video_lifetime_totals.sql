SELECT video_id, channel_key, editor_name, published_date, first_log_date, last_log_date, snapshots,
    total_views, total_likes, total_comments, total_shares, total_saves
FROM (
    SELECT *,
        min(log_date) OVER (PARTITION BY video_id) AS first_log_date,
        max(log_date) OVER (PARTITION BY video_id) AS last_log_date,
        count(*) OVER (PARTITION BY video_id) AS snapshots,
        row_number() OVER (PARTITION BY video_id ORDER BY log_date DESC NULLS FIRST, total_views DESC NULLS FIRST,
            total_likes DESC NULLS FIRST, total_comments DESC NULLS FIRST, total_shares DESC NULLS FIRST,
            total_saves DESC NULLS FIRST, channel_key DESC NULLS FIRST, editor_name DESC NULLS FIRST,
            published_date DESC NULLS FIRST, follower_count DESC NULLS FIRST) AS rn
    FROM stats WHERE log_date IS NOT NULL
) WHERE rn = 1
