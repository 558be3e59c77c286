WITH changes AS (
    SELECT DISTINCT engine_id, entry_time AS changed_at, method
    FROM activity_entries
    WHERE engine_id IS NOT NULL AND entry_time IS NOT NULL
        AND method IN ('UpdateEngine', 'SetIamPolicy', 'CreateAgent', 'UpdateAgent', 'UpdateDataConnector')
)
SELECT engine_id, changed_at, changes.method,
    count(*) FILTER (entry_time >= changed_at - INTERVAL 24 HOURS AND entry_time < changed_at) AS prompts_before,
    count(*) FILTER (entry_time >= changed_at AND entry_time < changed_at + INTERVAL 24 HOURS) AS prompts_after
FROM changes LEFT JOIN chat_entries USING (engine_id)
GROUP BY 1, 2, 3
