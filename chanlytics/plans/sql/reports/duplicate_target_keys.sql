SELECT month_label, channel_name, count(*) AS target_rows, count(DISTINCT target_revenue) AS revenue_values
FROM targets WHERE month_label IS NOT NULL AND channel_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
