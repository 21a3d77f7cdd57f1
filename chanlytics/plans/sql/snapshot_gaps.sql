SELECT video_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(log_date - 1 AS DATE) AS gap_end,
    CAST(log_date - prev - 1 AS INTEGER) AS missing_days
FROM (
    SELECT video_id, log_date, LAG(log_date) OVER (PARTITION BY video_id ORDER BY log_date) AS prev
    FROM (SELECT DISTINCT video_id, log_date FROM stats WHERE log_date IS NOT NULL)
)
WHERE log_date - prev > 1
