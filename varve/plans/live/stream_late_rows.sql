SELECT *, (epoch_us(high_mark) - epoch_us(extracted_time)) // 1000000 AS seconds_behind
FROM (
    SELECT line_id, batch_no, post_id, extracted_time,
        max(extracted_time) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM post_extracts
)
WHERE epoch_us(high_mark) - epoch_us(extracted_time) > 24 * 3600000000
