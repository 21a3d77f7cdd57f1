SELECT log_date, channel_key, sum(revenue) AS revenue, CAST(sum(orders) AS BIGINT) AS orders,
    CAST(count(DISTINCT platform) AS INTEGER) AS platforms
FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.log_date = s.log_date AND d.channel_key = s.channel_key)
GROUP BY ALL
