SELECT video_id, log_date, count(*) AS rows,
    count(DISTINCT (video_id, channel_key, editor_name, total_views, total_likes, total_comments, total_shares,
        total_saves, follower_count, log_date, published_date)) AS distinct_rows,
    count(*) - count(DISTINCT (video_id, channel_key, editor_name, total_views, total_likes, total_comments,
        total_shares, total_saves, follower_count, log_date, published_date)) AS exact_repeats,
    max(total_views) AS max_views
FROM stats WHERE log_date IS NOT NULL
GROUP BY video_id, log_date HAVING count(*) > 1
