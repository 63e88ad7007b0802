-- However the bars arrive, the monthly table ends up as a full rebuild would leave it.
SELECT * FROM (${monthly_bars})
