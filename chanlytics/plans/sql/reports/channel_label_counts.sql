SELECT channel_raw, min(platform) AS platform, min(channel_name) AS channel_name, count(*) AS orders,
    sum(revenue) AS revenue
FROM orders GROUP BY channel_raw
