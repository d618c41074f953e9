-- The stored link posts with their bare link.
linked AS (
    SELECT *, rtrim(regexp_extract(url, '^[^?#]*'), '/') AS link FROM stored_posts
    WHERE is_self IS NOT TRUE AND link <> ''
)
