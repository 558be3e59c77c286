WITH timed AS (
    SELECT DISTINCT trace_id, span_id, parent_span_id, span_name, epoch_us(start_time) AS starts,
        epoch_us(end_time) AS ends, date_trunc('week', timezone('UTC', start_time))::DATE AS week
    FROM trace_spans WHERE end_time >= start_time
),
clipped AS (
    SELECT p.trace_id, p.span_id, greatest(c.starts, p.starts) AS starts, least(c.ends, p.ends) AS ends
    FROM timed p JOIN timed c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
),
uncovered_before AS (
    SELECT trace_id, span_id, greatest(0, ends - greatest(starts, max(ends) OVER (
        PARTITION BY trace_id, span_id ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS added
    FROM clipped
),
owned AS (
    SELECT week, span_name, ends - starts AS total, total - coalesce(covered, 0) AS own
    FROM timed LEFT JOIN (SELECT trace_id, span_id, sum(added)::BIGINT AS covered FROM uncovered_before GROUP BY ALL)
        USING (trace_id, span_id)
)
SELECT week, span_name, count(*) AS spans, sum(total)::BIGINT AS total_us, sum(own)::BIGINT AS own_us,
    list(own ORDER BY own)[(95 * count(*) + 99) // 100] AS p95_own_us,
    sum(own) / nullif(sum(sum(own)) OVER (PARTITION BY week), 0) AS week_share
FROM owned GROUP BY week, span_name
