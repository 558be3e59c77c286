SELECT model, week, calls, durations[(50 * calls + 99) // 100] AS p50_us, durations[(95 * calls + 99) // 100] AS p95_us,
    durations[(99 * calls + 99) // 100] AS p99_us, output_per_second
FROM (
    SELECT model, week, count(*) AS calls, list(duration ORDER BY duration) AS durations,
        sum(output_tokens) / nullif(sum(duration) FILTER (output_tokens IS NOT NULL) / 1e6, 0) AS output_per_second
    FROM (SELECT *, epoch_us(end_time) - epoch_us(start_time) AS duration FROM distinct_calls)
    WHERE duration >= 0
    GROUP BY 1, 2
)
