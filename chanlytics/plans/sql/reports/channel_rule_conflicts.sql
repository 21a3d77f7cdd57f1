SELECT d.display_name, s.sales_key, d.target_name FROM dim d
JOIN (SELECT DISTINCT channel_name,
        CASE
            WHEN contains(lower(trim(channel_name)), 'bảo') THEN 'bao.tech'
            WHEN contains(lower(trim(channel_name)), 'ánh') THEN 'anh.shop'
            WHEN contains(lower(trim(channel_name)), 'việt') OR contains(lower(trim(channel_name)), 'viet') THEN 'viet.lab'
            ELSE lower(trim(channel_name))
        END AS sales_key FROM tiktok) s ON s.channel_name = d.display_name
WHERE lower(s.sales_key) <> lower(d.target_name)
