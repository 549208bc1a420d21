WITH unreadable AS (
    SELECT
        file_id,
        bool_or(time_text IS NOT NULL AND time_value IS NULL) AS bad_time,
        bool_or(number_text IS NOT NULL AND number_value IS NULL) AS bad_number
    FROM landed_values
    WHERE len(cells) = len(names)
    GROUP BY 1
),
lists AS (
    SELECT
        *,
        list_filter(required, lambda n: NOT list_contains(names, n)) AS missing,
        list_distinct(list_filter(names, lambda n: NOT list_contains(required, n))) AS added,
        list_filter(required, lambda n:
            bad_time AND n IN ('timestamp', 'opening_date', 'fraud_reported_date')
            OR bad_number AND n IN ('amount', 'risk_flag')
        ) AS uncastable,
        list_filter(
            list_transform(required, lambda n: list_position(names, n)), lambda i: i > 0
        ) AS places
    FROM landed_files LEFT JOIN unreadable USING (file_id)
    WHERE required IS NOT NULL
)
SELECT
    file_id,
    feed,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(added), ','), '') AS added_columns,
    coalesce(array_to_string(list_sort(uncastable), ','), '') AS uncastable_columns,
    places <> list_sort(places) AS reordered,
    coalesce(
        names <> lag(names) OVER (PARTITION BY folder, feed ORDER BY received_at, file_id), false
    ) AS header_changed
FROM lists
