SELECT column_name, null_rows, (SELECT count(*) FROM video_snapshots) AS total_rows FROM (
    SELECT 'video_id' AS column_name, count(*) FILTER (WHERE video_id IS NULL) AS null_rows FROM video_snapshots
    UNION ALL SELECT 'channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM video_snapshots
    UNION ALL SELECT 'editor_name', count(*) FILTER (WHERE editor_name IS NULL) FROM video_snapshots
    UNION ALL SELECT 'view_count', count(*) FILTER (WHERE view_count IS NULL) FROM video_snapshots
    UNION ALL SELECT 'like_count', count(*) FILTER (WHERE like_count IS NULL) FROM video_snapshots
    UNION ALL SELECT 'comment_count', count(*) FILTER (WHERE comment_count IS NULL) FROM video_snapshots
    UNION ALL SELECT 'share_count', count(*) FILTER (WHERE share_count IS NULL) FROM video_snapshots
    UNION ALL SELECT 'save_count', count(*) FILTER (WHERE save_count IS NULL) FROM video_snapshots
    UNION ALL SELECT 'follower_count', count(*) FILTER (WHERE follower_count IS NULL) FROM video_snapshots
    UNION ALL SELECT 'log_date', count(*) FILTER (WHERE log_date IS NULL) FROM video_snapshots
    UNION ALL SELECT 'published_date', count(*) FILTER (WHERE published_date IS NULL) FROM video_snapshots
    UNION ALL SELECT 'scraped_at', count(*) FILTER (WHERE scraped_at IS NULL) FROM video_snapshots
)
