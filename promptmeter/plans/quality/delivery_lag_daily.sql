SELECT event_date, product, entries, late_entries, early_entries, lags[(50 * entries + 99) // 100] AS p50_lag_us,
    lags[(99 * entries + 99) // 100] AS p99_lag_us, lags[-1] AS max_lag_us
FROM (
    SELECT event_date, product, count(*) AS entries, count(*) FILTER (lag > 120000000) AS late_entries,
        count(*) FILTER (lag < 0) AS early_entries, list(lag ORDER BY lag) AS lags
    FROM (SELECT *, epoch_us(receive_time) - epoch_us(entry_time) AS lag
        FROM routed_entries WHERE entry_time IS NOT NULL)
    GROUP BY 1, 2
)
