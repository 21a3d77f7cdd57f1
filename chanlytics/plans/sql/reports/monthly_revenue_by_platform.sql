SELECT CAST(date_trunc('month', log_date) AS DATE) AS month_start, platform, product_type,
    CAST(sum(order_count) AS BIGINT) AS orders, sum(revenue) AS revenue, CAST(sum(device_count) AS BIGINT) AS devices
FROM orders WHERE platform IN ('tiktok', 'instagram') GROUP BY ALL
