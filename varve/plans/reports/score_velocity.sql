WITH points AS (
    SELECT post_id, epoch_us(extracted_time) AS micros, arg_max(score, line_id)::BIGINT AS score
    FROM post_extracts WHERE post_id IS NOT NULL AND extracted_time IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
),
rated AS (
    SELECT *, (score - lag(score) OVER w) * 3.6e9 / (micros - lag(micros) OVER w) AS rate
    FROM points WINDOW w AS (PARTITION BY post_id ORDER BY micros)
)
SELECT post_id, count(rate) AS steps, arg_max(score, micros) - arg_min(score, micros) AS score_gain,
    score_gain * 3.6e9 / (max(micros) - min(micros)) AS mean_rate, max(rate) AS peak_rate,
    count(*) FILTER (rate < 0) AS falling_steps
FROM rated GROUP BY post_id HAVING count(*) > 1
