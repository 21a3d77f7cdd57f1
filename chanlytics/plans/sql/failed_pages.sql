SELECT feed, page_no, CAST(count(*) FILTER (WHERE status <> 200) AS INTEGER) AS failures,
    coalesce(max(payload_no) FILTER (WHERE status = 200) > min(payload_no) FILTER (WHERE status <> 200), false) AS recovered,
    arg_max(status, payload_no) AS last_status
FROM (SELECT * FROM feed_payloads UNION ALL SELECT * FROM target_payloads)
GROUP BY feed, page_no HAVING count(*) FILTER (WHERE status <> 200) > 0
