SELECT video_id, channel_key, log_date, 'views' AS counter, daily_views AS delta, prev_views AS previous, total_views AS current FROM daily WHERE daily_views < 0
UNION ALL SELECT video_id, channel_key, log_date, 'likes', daily_likes, prev_likes, total_likes FROM daily WHERE daily_likes < 0
UNION ALL SELECT video_id, channel_key, log_date, 'comments', daily_comments, prev_comments, total_comments FROM daily WHERE daily_comments < 0
UNION ALL SELECT video_id, channel_key, log_date, 'shares', daily_shares, prev_shares, total_shares FROM daily WHERE daily_shares < 0
UNION ALL SELECT video_id, channel_key, log_date, 'saves', daily_saves, prev_saves, total_saves FROM daily WHERE daily_saves < 0
