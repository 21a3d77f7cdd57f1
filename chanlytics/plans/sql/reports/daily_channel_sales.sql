SELECT log_date, channel_key, sum(revenue) AS revenue, CAST(sum(lead_count) AS BIGINT) AS leads,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(device_count) AS BIGINT) AS devices
FROM sales GROUP BY ALL
