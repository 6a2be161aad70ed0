WITH marked AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY user_uuid ORDER BY sold_at) + INTERVAL 30 MINUTE AS after_pause
    FROM new_lines WHERE user_uuid IS NOT NULL AND sold_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_uuid ORDER BY sold_at) AS visit FROM marked)
SELECT user_uuid, min(sold_at) AS visit_start, max(sold_at) AS visit_end, count(*) AS line_count,
    coalesce(sum(product_quantity), 0)::BIGINT AS units
FROM numbered GROUP BY user_uuid, visit
