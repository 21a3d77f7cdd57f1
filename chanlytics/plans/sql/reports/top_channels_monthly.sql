SELECT platform, month_start, CAST(rank AS INTEGER) AS rank, channel_key, revenue, orders, share FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, month_start ORDER BY revenue DESC, channel_key) AS rank,
        CASE WHEN sum(revenue) OVER (PARTITION BY platform, month_start) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY platform, month_start) * 100 END AS share
    FROM (
        SELECT platform, CAST(date_trunc('month', log_date) AS DATE) AS month_start, channel_key,
            sum(revenue) AS revenue, CAST(sum(orders) AS BIGINT) AS orders
        FROM sales WHERE log_date IS NOT NULL AND channel_key IS NOT NULL GROUP BY ALL
    )
) WHERE rank <= 5
