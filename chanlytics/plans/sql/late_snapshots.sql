SELECT CAST(log_date AS DATE) AS log_date, count(*) AS rows,
    count(*) FILTER (WHERE CAST(scraped_at AS DATE) - CAST(log_date AS DATE) > 1) AS late_rows,
    CAST(max(CAST(scraped_at AS DATE) - CAST(log_date AS DATE)) AS INTEGER) AS max_delay_days
FROM video_snapshots WHERE log_date IS NOT NULL
GROUP BY 1
