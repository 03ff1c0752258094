-- Growth by publication lag k, from dates that are at least k days old, carried
-- over the lags that each date still has ahead.
WITH dated AS (
    SELECT CAST(incident_datetime AS DATE) AS e, CAST(data_as_of AS DATE) AS p FROM incident_reports
), last_day AS (
    SELECT MAX(p) - 1 AS d FROM dated
), cells AS (
    SELECT e, GREATEST(p - e, 0) AS lag, COUNT(*) AS n FROM dated, last_day WHERE p <= d GROUP BY 1, 2
), counted AS (
    SELECT k, SUM(n) FILTER (lag <= k) AS reached, COALESCE(SUM(n) FILTER (lag <= k - 1), 0) AS before
    FROM cells, last_day, (SELECT UNNEST(range(1, (SELECT MAX(lag) + 1 FROM cells))) AS k)
    WHERE e <= d - CAST(k AS INTEGER)
    GROUP BY k
), growth AS (
    SELECT k, CASE WHEN before = 0 THEN 1.0 ELSE CAST(reached AS DOUBLE) / before END AS g FROM counted
), dates AS (
    SELECT e, SUM(n) AS n FROM cells GROUP BY e
), shares AS (
    SELECT e, ANY_VALUE(n) AS n, 1 / COALESCE(PRODUCT(g), 1) AS settled_share
    FROM dates CROSS JOIN last_day LEFT JOIN growth ON k > d - e
    GROUP BY e
)
SELECT e AS event_date, CAST(n AS BIGINT) AS n, settled_share, n / settled_share AS expected_n FROM shares
