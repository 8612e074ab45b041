SELECT quote_id, symbol, received_at, payload, reason
FROM assessed_responses
WHERE reason IS NOT NULL
