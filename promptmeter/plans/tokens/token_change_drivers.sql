WITH owned AS (SELECT * FROM distinct_calls LEFT JOIN chat_owners USING (trace_id) WHERE start_time IS NOT NULL),
members AS (
    SELECT week AS call_week, tokens AS spent, 'model' AS dimension, model AS member FROM owned
    UNION ALL SELECT week, tokens, 'engine', engine_id FROM owned
    UNION ALL SELECT week, tokens, 'principal', principal FROM owned
),
compared AS (
    SELECT week, dimension, member,
        sum(if(call_week = week, spent, 0))::BIGINT AS tokens,
        sum(if(call_week < week, spent, 0))::BIGINT AS previous_tokens
    FROM (SELECT week FROM owned INTERSECT SELECT week + 7 FROM owned)
    JOIN members ON call_week BETWEEN week - 7 AND week
    GROUP BY 1, 2, 3
)
SELECT week, dimension,
    row_number() OVER (
        PARTITION BY week, dimension ORDER BY abs(tokens - previous_tokens) DESC, member NULLS FIRST)::INT AS position,
    member, tokens, previous_tokens, tokens - previous_tokens AS change
FROM compared
WHERE tokens <> previous_tokens
QUALIFY position <= 10
