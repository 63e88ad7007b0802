-- The members that fill a stored column; `column_name` is given where lenient typing converts them.
SELECT feed, unnest(map_keys(members)) AS member_name, unnest(map_values(members)) AS column_name
FROM (VALUES
    ('prices', MAP {'1. open': NULL, '2. high': NULL, '3. low': NULL, '4. close': NULL, '5. volume': NULL}),
    ('overview', MAP {
        'Symbol': NULL, 'AssetType': NULL, 'Name': NULL, 'CIK': NULL, 'Exchange': NULL, 'Currency': NULL,
        'Country': NULL, 'Sector': NULL, 'Industry': NULL, 'LatestQuarter': 'latest_quarter',
        'MarketCapitalization': 'market_capitalization', 'PERatio': 'peratio', 'EPS': 'eps', 'Beta': 'beta',
        '52WeekHigh': 'fifty_two_week_high', '52WeekLow': 'fifty_two_week_low'}),
    ('income', MAP {
        'fiscalDateEnding': 'fiscal_date_ending', 'reportedCurrency': NULL, 'totalRevenue': 'total_revenue',
        'grossProfit': 'gross_profit', 'costOfRevenue': 'cost_of_revenue', 'operatingIncome': 'operating_income',
        'operatingExpenses': 'operating_expenses', 'ebitda': 'ebitda', 'ebit': 'ebit', 'netIncome': 'net_income',
        'researchAndDevelopment': 'research_and_development',
        'sellingGeneralAndAdministrative': 'selling_general_and_admin', 'interestExpense': 'interest_expense',
        'incomeTaxExpense': 'income_tax_expense'}),
    ('indicators', MAP {'date': 'observation_date', 'value': 'observation_value'})
) AS feeds (feed, members)
