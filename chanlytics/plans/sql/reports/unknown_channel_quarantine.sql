SELECT channel_raw, min(channel_name) AS channel_name, count(*) AS orders, sum(revenue) AS revenue,
    min(log_date) AS first_date, max(log_date) AS last_date
FROM orders WHERE platform = 'unknown' GROUP BY channel_raw
