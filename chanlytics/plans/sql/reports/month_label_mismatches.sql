SELECT month_label, 'T' || month(log_date) || '/' || lpad(CAST(year(log_date) AS VARCHAR), 4, '0') AS expected_label,
    platform, count(*) AS orders, sum(revenue) AS revenue
FROM orders
WHERE platform IN ('tiktok', 'instagram') AND log_date IS NOT NULL
    AND trim(month_label, ' \t\n\r' || chr(160)) IS DISTINCT FROM ('T' || month(log_date) || '/' || lpad(CAST(year(log_date) AS VARCHAR), 4, '0'))
GROUP BY ALL
