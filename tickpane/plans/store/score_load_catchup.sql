WITH backlog AS (
    SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS place, count(*) OVER () AS total,
           ((place - 1) // greatest(1000, (total + 19) // 20) + 1)::INTEGER AS batch_number
    FROM score_messages
    WHERE msg_offset > ALL (SELECT msg_offset FROM score_messages WHERE arrived_at < '2025-03-01 00:00:00Z')
),
loaded AS (
    SELECT DISTINCT batch_number, window_label, symbol, score_time FROM routed_scores JOIN backlog USING (msg_offset)
),
inserted AS (
    SELECT min(batch_number) AS batch_number
    FROM loaded ANTI JOIN score_documents USING (window_label, symbol, score_time)
    GROUP BY window_label, symbol, score_time
)
SELECT batch_number, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_messages,
       min(total - place) AS n_waiting,
       (SELECT count(*) FROM inserted WHERE batch_number = backlog.batch_number) AS n_inserted,
       (SELECT count(*) FROM loaded WHERE batch_number = backlog.batch_number)
           - (SELECT count(*) FROM inserted WHERE batch_number = backlog.batch_number) AS n_replaced,
       (SELECT count(*) FROM score_documents)
           + (SELECT count(*) FROM inserted WHERE batch_number <= backlog.batch_number) AS n_documents
FROM backlog
GROUP BY batch_number
