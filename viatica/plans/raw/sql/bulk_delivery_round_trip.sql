SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (exported = '') AS empty_count,
       count(DISTINCT exported) AS distinct_count, sum(length(exported))::BIGINT AS char_count
FROM (
    -- The class lists what cp1252 can hold.
    SELECT *, regexp_replace(coalesce(value, ''), '[^\x00-\x7F\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g')
              AS exported
    FROM raw_cells
)
GROUP BY 1, 2
