SELECT video_id, log_date, channel_key, editor_name, total_views, total_likes, total_comments, total_shares,
    total_saves, follower_count, published_date, scraped_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, log_date ORDER BY scraped_at DESC NULLS FIRST,
        total_views DESC NULLS FIRST, total_likes DESC NULLS FIRST, total_comments DESC NULLS FIRST,
        total_shares DESC NULLS FIRST, total_saves DESC NULLS FIRST, channel_key DESC NULLS FIRST,
        editor_name DESC NULLS FIRST, published_date DESC NULLS FIRST, follower_count DESC NULLS FIRST) AS rn
    FROM stats WHERE log_date IS NOT NULL
) WHERE rn = 1
