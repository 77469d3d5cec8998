-- Given sliced(message_id, publish_time, slice): each delivery with its slice's watermark.
watermarks AS (
    SELECT slice, max(max(publish_time)) OVER (
               ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark
    FROM sliced GROUP BY slice
),
in_time AS (
    SELECT message_id, slice, $publish_minute AS window_start
    FROM sliced JOIN watermarks USING (slice)
    WHERE watermark IS NULL OR watermark < $publish_minute + INTERVAL 360 SECOND
)
