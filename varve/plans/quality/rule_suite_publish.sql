SELECT table_name || '_suite' AS suite_name, (row_number() OVER (PARTITION BY table_name ORDER BY rule_id))::INTEGER AS position,
    rule_type, column_name, value_set, min_value, max_value, time_format
FROM (SELECT * EXCLUDE (rule_id), min(rule_id) AS rule_id FROM quality_rules GROUP BY ALL)
