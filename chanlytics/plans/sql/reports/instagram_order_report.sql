SELECT log_date, trim(channel_name) AS channel_name, 'instagram' AS platform, revenue, order_count AS orders,
    device_count, week_label, month_label
FROM instagram
