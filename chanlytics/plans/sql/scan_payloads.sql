SELECT payload_no, feed, page_no, body, fetched_at FROM feed_payloads WHERE status = 200
