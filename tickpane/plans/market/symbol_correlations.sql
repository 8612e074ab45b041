SELECT symbol_a, symbol_b, n_minutes, correlation
FROM linked_symbols
WHERE symbol_a < symbol_b
