-- The last four rows of each series are test, the rest train.
WITH s AS (
    SELECT series_id, try_strptime(ds, '%Y/%m/%d')::DATE AS ds, y FROM monthly_series WHERE y IS NOT NULL
),
split AS (
    SELECT series_id, ds, y,
           CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 4 THEN 'test' ELSE 'train' END AS split
    FROM s WHERE ds IS NOT NULL
)
SELECT * FROM split
