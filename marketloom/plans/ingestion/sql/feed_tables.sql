-- The table that each feed fills.
SELECT * FROM (
    VALUES ('prices', 'stock_prices_raw'), ('overview', 'company_overview_raw'),
           ('income', 'income_statement_raw'), ('indicators', 'economic_indicators_raw')
) AS feeds (feed, target_table)
