SELECT dataset_name, product, count(insert_id) > 0 AS available, count(insert_id) AS entries,
    min(event_date) AS first_date, max(event_date) AS last_date,
    coalesce(last_date - first_date + 1 - count(DISTINCT event_date), 0)::INT AS missing_days
FROM method_routes LEFT JOIN warehouse_entries USING (dataset_name)
GROUP BY 1, 2
