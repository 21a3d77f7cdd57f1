tiktok AS (SELECT * FROM orders WHERE platform = 'tiktok'),
instagram AS (SELECT * FROM orders WHERE platform = 'instagram'),
sales AS (
    SELECT 'tiktok' AS platform,
        CASE
            WHEN contains(lower(trim(channel_name)), 'bảo') THEN 'bao.tech'
            WHEN contains(lower(trim(channel_name)), 'ánh') THEN 'anh.shop'
            WHEN contains(lower(trim(channel_name)), 'việt') OR contains(lower(trim(channel_name)), 'viet') THEN 'viet.lab'
            ELSE lower(trim(channel_name))
        END AS channel_key,
        revenue, 0 AS lead_count, order_count AS orders, device_count, log_date
    FROM tiktok
    UNION ALL
    SELECT 'instagram', trim(channel_name), revenue, 0, order_count, device_count, log_date FROM instagram
),
dim AS (
    SELECT md5(display_name) AS channel_key, display_name,
        CASE
            WHEN lower(display_name) LIKE lower('%Ánh%') THEN 'anh.shop'
            WHEN lower(display_name) LIKE lower('%Bảo%') THEN 'bao.tech'
            WHEN lower(display_name) LIKE lower('Tiktok %t') AND display_name NOT LIKE '%Bảo%' THEN 'viet.lab'
            ELSE display_name
        END AS target_name,
        CASE
            WHEN lower(display_name) LIKE lower('%Ánh%') THEN '@anh.shop'
            WHEN lower(display_name) LIKE lower('%Bảo%') THEN '@bao.tech'
            WHEN lower(display_name) LIKE lower('Tiktok %t') AND display_name NOT LIKE '%Bảo%' THEN '@viet.lab'
            ELSE display_name
        END AS tiktok_stats_name
    FROM (SELECT DISTINCT channel_name AS display_name FROM tiktok)
),
monthly_sales AS (
    SELECT replace(month_label, 'Tháng ', 'T') AS month_label, channel_name,
        sum(revenue) AS actual_revenue, CAST(sum(order_count) AS BIGINT) AS actual_orders
    FROM tiktok GROUP BY ALL
)
