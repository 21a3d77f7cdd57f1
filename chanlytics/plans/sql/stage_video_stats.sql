SELECT video_id, channel_key, editor_name, total_views, total_likes, total_comments, total_shares,
    total_saves, follower_count, log_date, published_date
FROM stats
