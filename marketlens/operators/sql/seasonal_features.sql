-- Fourier terms of the 30.5-day cycle for each series date.
SELECT series_id, ds,
       sin(2 * pi() * 1 * (ds - DATE '1970-01-01') / 30.5) AS sin_1, cos(2 * pi() * 1 * (ds - DATE '1970-01-01') / 30.5) AS cos_1,
       sin(2 * pi() * 2 * (ds - DATE '1970-01-01') / 30.5) AS sin_2, cos(2 * pi() * 2 * (ds - DATE '1970-01-01') / 30.5) AS cos_2,
       sin(2 * pi() * 3 * (ds - DATE '1970-01-01') / 30.5) AS sin_3, cos(2 * pi() * 3 * (ds - DATE '1970-01-01') / 30.5) AS cos_3,
       sin(2 * pi() * 4 * (ds - DATE '1970-01-01') / 30.5) AS sin_4, cos(2 * pi() * 4 * (ds - DATE '1970-01-01') / 30.5) AS cos_4,
       sin(2 * pi() * 5 * (ds - DATE '1970-01-01') / 30.5) AS sin_5, cos(2 * pi() * 5 * (ds - DATE '1970-01-01') / 30.5) AS cos_5
FROM (SELECT series_id, try_strptime(ds, '%Y/%m/%d')::DATE AS ds FROM monthly_series)
