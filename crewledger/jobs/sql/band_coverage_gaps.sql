-- uses: pay, bands
WITH banded AS (
    SELECT year(d)::INT AS year, upper(trim(p.level, ' ')) AS level,
        upper(trim(p.step, ' ')) AS step, target,
        count(b.row_id) OVER (PARTITION BY p.row_id) AS candidates
    FROM pay p
    LEFT JOIN bands b
        ON upper(trim(p.level, ' ')) = upper(b.level) AND upper(trim(p.step, ' ')) = upper(b.step)
        AND d BETWEEN band_start AND coalesce(band_end, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY band_start DESC, b.row_id DESC) = 1
)
SELECT year, level, step, count(*) AS salary_rows,
    count(*) FILTER (candidates = 0) AS without_band,
    count(*) FILTER (candidates > 1) AS with_several_bands,
    count(*) FILTER (candidates > 0 AND coalesce(target, 0) <= 0) AS without_target
FROM banded
WHERE year IS NOT NULL AND level <> '' AND step <> ''
GROUP BY year, level, step
HAVING without_band + with_several_bands + without_target > 0
