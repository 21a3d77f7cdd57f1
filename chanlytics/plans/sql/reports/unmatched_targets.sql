SELECT month_label, channel_name, target_revenue, target_leads FROM targets t
WHERE NOT EXISTS (
    SELECT 1 FROM monthly_sales s JOIN dim d ON s.channel_name = d.display_name
    WHERE s.month_label = t.month_label AND d.target_name = t.channel_name
)
