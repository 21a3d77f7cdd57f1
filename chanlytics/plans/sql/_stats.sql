stats AS (
    SELECT
        video_id,
        CASE lower(trim(regexp_replace(channel_name, '(?s)^(.*?)(?:https?://(?:www\.)?tiktok\.com/@?|^@)', '\1')))
            WHEN 'tiktok bảo' THEN 'bao.tech'
            WHEN 'bảo' THEN 'bao.tech'
            ELSE lower(trim(regexp_replace(channel_name, '(?s)^(.*?)(?:https?://(?:www\.)?tiktok\.com/@?|^@)', '\1')))
        END AS channel_key,
        editor_name,
        CAST(view_count AS BIGINT) AS total_views,
        CAST(like_count AS BIGINT) AS total_likes,
        CAST(comment_count AS BIGINT) AS total_comments,
        CAST(share_count AS BIGINT) AS total_shares,
        CAST(save_count AS BIGINT) AS total_saves,
        CAST(follower_count AS BIGINT) AS follower_count,
        CAST(log_date AS DATE) AS log_date,
        CAST(published_date AS DATE) AS published_date,
        scraped_at,
        channel_name AS raw_channel
    FROM video_snapshots
),
deltas AS (
    SELECT *,
        total_views - prev_views AS d_views
    FROM (
        SELECT *,
            LAG(total_views) OVER w AS prev_views,
            LAG(total_likes) OVER w AS prev_likes,
            LAG(total_comments) OVER w AS prev_comments,
            LAG(total_shares) OVER w AS prev_shares,
            LAG(total_saves) OVER w AS prev_saves
        FROM stats
        WINDOW w AS (PARTITION BY video_id ORDER BY log_date NULLS LAST, total_views NULLS LAST,
                     total_likes NULLS LAST, total_comments NULLS LAST, total_shares NULLS LAST,
                     total_saves NULLS LAST, channel_key NULLS LAST, editor_name NULLS LAST,
                     published_date NULLS LAST, follower_count NULLS LAST)
    )
),
daily AS (
    SELECT video_id, channel_key, editor_name, total_views, total_likes, total_comments, total_shares,
        total_saves, follower_count, log_date, published_date,
        prev_views, prev_likes, prev_comments, prev_shares, prev_saves,
        coalesce(total_views - prev_views, total_views) AS daily_views,
        coalesce(total_likes - prev_likes, total_likes) AS daily_likes,
        coalesce(total_comments - prev_comments, total_comments) AS daily_comments,
        coalesce(total_shares - prev_shares, total_shares) AS daily_shares,
        coalesce(total_saves - prev_saves, total_saves) AS daily_saves
    FROM deltas
)
