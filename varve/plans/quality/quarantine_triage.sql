WITH records AS (
    SELECT table_name, timezone('UTC', ingestion_time)::DATE AS ingestion_day,
        json_extract_string(CASE WHEN json_valid(raw_data) THEN raw_data END, '$.post_id') AS post_id,
        coalesce(nullif(list_distinct(list_filter(string_split(violated_rules, '; '), lambda m: m <> '')), []), ['unknown']) AS messages
    FROM (SELECT DISTINCT * FROM quarantine_log)
),
causes AS (
    SELECT *, strpos(message, ']') AS bracket, prefix(message, '[') AND bracket > 0 AND message[bracket + 1] = ' ' AS has_column
    FROM (SELECT *, unnest(messages) AS message FROM records)
)
SELECT table_name, ingestion_day, CASE WHEN has_column THEN message[2:bracket - 1] END AS column_name,
    CASE WHEN has_column THEN message[bracket + 2:] ELSE message END AS rule,
    count(*) AS row_count, count(*) FILTER (len(messages) = 1) AS sole_cause_rows, count(DISTINCT post_id) AS posts
FROM causes GROUP BY ALL
