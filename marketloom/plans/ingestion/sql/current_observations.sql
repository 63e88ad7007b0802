-- The current row of each key of the stored economic series.
SELECT * FROM economic_indicators_raw
WHERE observation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indicator_name, observation_date ORDER BY loaded_at DESC) = 1
