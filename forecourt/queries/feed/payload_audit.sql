-- needs: opened_responses
SELECT source_table, payload_id, feed_id, fetched_at, copies, status, len(items) AS item_count
FROM opened_responses
