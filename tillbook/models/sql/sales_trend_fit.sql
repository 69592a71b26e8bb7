-- A regression of value on time, after taking each calendar month's mean off both.
WITH monthly AS (
    SELECT store_code, cat, date_diff('month', DATE '2019-01-01', tanggal) AS t, sum(netsales) AS total
    FROM dated_sales
    WHERE tanggal BETWEEN '2019-01-01' AND '2021-03-31'
    GROUP BY ALL
), axis AS (
    SELECT *, unnest(range(27)) AS t
    FROM (SELECT store_code, cat, count(*)::INTEGER AS active_months FROM monthly GROUP BY ALL)
    WHERE active_months >= 6
), series AS (
    SELECT axis.*, coalesce(total, 0)::DOUBLE AS y
    FROM axis LEFT JOIN monthly
        ON axis.store_code IS NOT DISTINCT FROM monthly.store_code
        AND axis.cat IS NOT DISTINCT FROM monthly.cat
        AND axis.t = monthly.t
), centred AS (
    SELECT *, avg(t) OVER season AS mean_t, avg(y) OVER season AS mean_y
    FROM series
    WINDOW season AS (PARTITION BY store_code, cat, t % 12)
), fitted AS (
    SELECT *, regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY store_code, cat) AS rise FROM centred
)
SELECT store_code, cat, active_months,
    round(max(rise), 6) AS slope,
    round(sqrt(avg(pow(y - mean_y - rise * (t - mean_t), 2))), 6) AS rmse,
    round(max(mean_y + rise * (27 - mean_t)) FILTER (t = 3), 6) AS next_month
FROM fitted
GROUP BY ALL
