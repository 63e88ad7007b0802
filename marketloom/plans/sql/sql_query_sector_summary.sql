-- Monthly trading by sector.
SELECT coalesce(nullif(nullif(sector, ''), 'None'), 'UNKNOWN') AS sector,
    date_trunc('month', trade_date)::DATE AS month_start,
    count(DISTINCT ticker) AS ticker_count, count(*) AS bar_count,
    sum(volume)::BIGINT AS total_volume, sum(close_price * volume) AS traded_value
FROM (${current_prices}) LEFT JOIN (${current_companies}) ON symbol = ticker
WHERE volume >= 0
GROUP BY 1, 2
