SELECT s.month_label, d.channel_key, s.channel_name AS sales_display_name, s.actual_revenue,
    CAST(t.target_revenue AS DECIMAL(28,4)) AS target_revenue,
    CASE WHEN CAST(t.target_revenue AS DECIMAL(28,4)) > 0
        THEN s.actual_revenue / CAST(CAST(t.target_revenue AS DECIMAL(28,4)) AS DOUBLE) * 100 ELSE 0 END AS revenue_achievement_rate,
    s.actual_orders, CAST(t.target_leads AS DECIMAL(28,4)) AS target_leads
FROM monthly_sales s
JOIN (SELECT DISTINCT channel_key, display_name, target_name FROM dim) d ON s.channel_name = d.display_name
LEFT JOIN targets t ON t.month_label = s.month_label AND t.channel_name = d.target_name
