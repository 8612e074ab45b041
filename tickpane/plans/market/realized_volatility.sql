SELECT here.symbol, make_timestamptz(here.minute * 60000000) AS minute_start, here.log_return,
       count(*)::INTEGER AS n_returns, sqrt(sum(pow(recent.log_return, 2))) AS volatility
FROM minute_returns here
JOIN minute_returns recent ON recent.symbol = here.symbol AND recent.minute BETWEEN here.minute - 59 AND here.minute
GROUP BY here.symbol, here.minute, here.log_return
