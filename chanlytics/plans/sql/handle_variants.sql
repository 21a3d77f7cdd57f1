SELECT s.channel_key, v.channel_name, count(*) AS rows, count(DISTINCT v.video_id) AS videos
FROM video_snapshots v
JOIN (SELECT DISTINCT raw_channel AS raw, channel_key FROM stats) s ON s.raw IS NOT DISTINCT FROM v.channel_name
GROUP BY ALL
