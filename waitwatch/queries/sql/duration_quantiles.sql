SELECT form_key, readings, times[(50 * readings + 99) // 100] AS p50, times[(90 * readings + 99) // 100] AS p90,
       times[(99 * readings + 99) // 100] AS p99
FROM (SELECT form_key, count(*) AS readings, list(time_val ORDER BY time_val) AS times
      FROM observations WHERE time_units = 'Months' AND isfinite(time_val) GROUP BY ROLLUP (form_key))
