SELECT month_label, trim(channel_name) AS channel_name, sum(revenue) AS revenue, CAST(sum(order_count) AS BIGINT) AS orders,
    CAST(sum(device_count) AS BIGINT) AS devices, CAST(count(DISTINCT log_date) AS INTEGER) AS days
FROM instagram GROUP BY ALL
