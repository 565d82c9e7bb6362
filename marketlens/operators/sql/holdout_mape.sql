-- MAPE of a last-value stand-in forecast over each series' holdout rows.
WITH s AS (
    SELECT series_id, try_strptime(ds, '%Y/%m/%d')::DATE AS ds, y FROM monthly_series WHERE y IS NOT NULL
),
split AS (
    SELECT series_id, ds, y,
           CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 4 THEN 'test' ELSE 'train' END AS split
    FROM s WHERE ds IS NOT NULL
),
last AS (SELECT series_id, arg_max(y, ds) AS yhat FROM split WHERE split = 'train' GROUP BY 1),
sc AS (
    SELECT t.series_id,
           100 * avg(CASE WHEN t.y <> 0 THEN abs((t.y - abs(l.yhat)) / t.y) END) AS mape,
           count(*) FILTER (WHERE t.y <> 0)::BIGINT AS rows_scored
    FROM split t JOIN last l USING (series_id) WHERE t.split = 'test' GROUP BY 1
)
SELECT series_id, mape::DOUBLE AS mape, rows_scored FROM sc
