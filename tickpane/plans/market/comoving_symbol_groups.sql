WITH RECURSIVE reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM used_ticks
    UNION
    SELECT symbol, symbol_b FROM reachable JOIN linked_symbols ON symbol_a = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size, count(symbol_b) AS n_links
FROM reachable LEFT JOIN linked_symbols ON symbol_a = symbol AND symbol_b = member
GROUP BY symbol
