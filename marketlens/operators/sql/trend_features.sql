-- Scaled time, changepoints and hinge terms per calendar date.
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
),
tr AS (
    SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS pos
    FROM split WHERE split = 'train'
),
st AS (
    SELECT series_id, min(ds) AS ds0, max(ds) AS ds1, count(*) AS m,
           floor(0.8 * count(*))::BIGINT AS h, least(25, floor(0.8 * count(*))::BIGINT - 1) AS c
    FROM tr GROUP BY 1 HAVING count(*) >= 2
),
cp AS (
    SELECT st.series_id,
           list((tr.ds - st.ds0) / (st.ds1 - st.ds0)::DOUBLE ORDER BY i) AS changepoints
    FROM st, range(1, 26) r(i), tr
    WHERE i <= st.c AND tr.series_id = st.series_id
      AND tr.pos = round_even(i * (st.h - 1) / st.c::DOUBLE, 0)
    GROUP BY 1
),
rows AS (
    SELECT cal.series_id, cal.ds, (cal.ds - st.ds0) / (st.ds1 - st.ds0)::DOUBLE AS t,
           coalesce(cp.changepoints, []::DOUBLE[]) AS changepoints
    FROM cal JOIN st USING (series_id) LEFT JOIN cp USING (series_id)
)
SELECT series_id, ds, t, changepoints,
       list_transform(changepoints, lambda s: greatest(t - s, 0.0)) AS hinges
FROM rows
