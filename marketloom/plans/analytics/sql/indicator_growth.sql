-- Period changes and yearly growth of the economic series.
WITH observations AS (${current_observations})
SELECT o.indicator_name, o.observation_date, o.observation_value, p.observation_date AS previous_date,
    o.observation_value - p.observation_value AS period_change,
    CASE WHEN y.observation_value > 0 THEN o.observation_value / y.observation_value - 1 END AS year_growth
FROM observations o
ASOF LEFT JOIN (SELECT * FROM observations WHERE observation_value IS NOT NULL) p
    ON p.indicator_name = o.indicator_name AND o.observation_date > p.observation_date
LEFT JOIN observations y
    ON y.indicator_name = o.indicator_name AND year(y.observation_date) = year(o.observation_date) - 1
    AND strftime(y.observation_date, '%m-%d') = strftime(o.observation_date, '%m-%d')
