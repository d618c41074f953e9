SELECT drop_id, file_path, first(drop_id) OVER copies AS first_drop_id,
    (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) // 1000000 AS seconds_after,
    count(*) OVER (PARTITION BY content) AS deliveries
FROM csv_drops
WHERE len(list_filter(string_split(ltrim(content, chr(65279)), chr(10)), lambda line: trim(line, chr(13)) <> '')) > 1
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, drop_id)
QUALIFY drop_id <> first_drop_id
