WITH models AS (
    SELECT coalesce(model, 'default-model') AS name, coalesce(sum(input_tokens), 0)::BIGINT AS inputs,
        coalesce(sum(output_tokens), 0)::BIGINT AS outputs
    FROM model_calls GROUP BY 1
),
days AS (
    SELECT event_date, count(*) AS n FROM assistant_entries WHERE event_date IS NOT NULL
    GROUP BY 1 ORDER BY 1 DESC LIMIT 30
),
users AS (SELECT coalesce(principal, 'Anonymous / Service') AS name, count(*) AS n FROM assistant_entries GROUP BY 1),
feed AS (
    SELECT entry_time, coalesce(principal, 'Anonymous') AS name, coalesce(user_query, method) AS query
    FROM assistant_entries
),
results AS (
    SELECT 'kpis' AS section, 1 AS position,
        json_object('total_queries', count(*), 'unique_users', count(DISTINCT principal),
            'total_sessions', count(DISTINCT session_id), 'active_engines', count(DISTINCT engine_id)) AS cells
    FROM assistant_entries
    UNION ALL
    SELECT 'tokens_by_model', row_number() OVER (ORDER BY inputs + outputs DESC, name) AS position,
        json_object('model', if(name = '', 'Unknown', name), 'input_tokens', inputs, 'output_tokens', outputs,
            'total_tokens', inputs + outputs)
    FROM models QUALIFY position <= 5
    UNION ALL
    SELECT 'daily_tokens', row_number() OVER (ORDER BY event_date),
        json_object('date', event_date, 'total_tokens', sum(tokens)::BIGINT)
    FROM model_calls WHERE event_date IS NOT NULL GROUP BY event_date
    UNION ALL
    SELECT 'daily_volume', row_number() OVER (ORDER BY event_date), json_object('date', event_date, 'count', n)
        FROM days
    UNION ALL
    SELECT 'top_users', row_number() OVER (ORDER BY n DESC, name) AS position,
        json_object('user', coalesce(nullif(split_part(name, '@', 1), ''), name), 'count', n)
    FROM users QUALIFY position <= 5
    UNION ALL
    SELECT 'top_queries', row_number() OVER (ORDER BY count(*) DESC, user_query) AS position,
        json_object('query', user_query, 'count', count(*))
    FROM assistant_entries WHERE user_query[:2] NOT IN ('', '{"') GROUP BY user_query QUALIFY position <= 8
    UNION ALL
    SELECT 'recent_activity', row_number() OVER (ORDER BY entry_time DESC NULLS LAST, name, query) AS position,
        json_object('user', name, 'query', if(query = '', 'Method Action', query),
            'timestamp', strftime(timezone('UTC', entry_time), '%H:%M:%S'))
    FROM feed QUALIFY position <= 5
)
SELECT section, position::INT AS position, field, cells ->> field AS value
FROM (SELECT *, unnest(json_keys(cells)) AS field FROM results)
