SELECT m.channel_key, m.month_start, m.revenue, coalesce(p.revenue, 0.0) AS previous_revenue,
    CASE WHEN coalesce(p.revenue, 0.0) > 0 THEN (m.revenue - p.revenue) / p.revenue * 100 END AS change_pct
FROM (
    SELECT channel_key, CAST(date_trunc('month', log_date) AS DATE) AS month_start, sum(revenue) AS revenue
    FROM sales WHERE log_date IS NOT NULL GROUP BY ALL
) m
LEFT JOIN (
    SELECT channel_key, CAST(date_trunc('month', log_date) AS DATE) AS month_start, sum(revenue) AS revenue
    FROM sales WHERE log_date IS NOT NULL GROUP BY ALL
) p ON p.channel_key IS NOT DISTINCT FROM m.channel_key AND p.month_start = m.month_start - INTERVAL 1 MONTH
