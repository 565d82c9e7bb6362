-- Train dates of each series plus the next twelve month starts.
WITH s AS (
    SELECT series_id, try_strptime(ds, '%Y/%m/%d')::DATE AS ds, y FROM monthly_series WHERE y IS NOT NULL
),
split AS (
    SELECT series_id, ds, y,
           CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 4 THEN 'test' ELSE 'train' END AS split
    FROM s WHERE ds IS NOT NULL
), cal AS (
    SELECT series_id, ds, false AS is_future FROM split WHERE split = 'train'
    UNION ALL
    SELECT series_id, CAST(last + to_months(i) AS DATE), true
    FROM (SELECT series_id, max(ds) AS last FROM split WHERE split = 'train' GROUP BY 1), range(1, 13) r(i)
)
SELECT * FROM cal
