-- Every report of every OK income response, typed.
SELECT response_id, container, record_no, key_entity AS ticker, report_type, key_date AS fiscal_date_ending,
    record ->> '$.reportedCurrency' AS reported_currency,
    amounts[1] AS total_revenue, amounts[2] AS gross_profit, amounts[3] AS cost_of_revenue,
    amounts[4] AS operating_income, amounts[5] AS operating_expenses, amounts[6] AS ebitda, amounts[7] AS ebit,
    amounts[8] AS net_income, amounts[9] AS research_and_development, amounts[10] AS selling_general_and_admin,
    amounts[11] AS interest_expense, amounts[12] AS income_tax_expense, fetched_at
FROM (
    SELECT *,
        list_transform(
            record ->> ['$.totalRevenue', '$.grossProfit', '$.costOfRevenue', '$.operatingIncome',
                '$.operatingExpenses', '$.ebitda', '$.ebit', '$.netIncome', '$.researchAndDevelopment',
                '$.sellingGeneralAndAdministrative', '$.interestExpense', '$.incomeTaxExpense'],
            lambda text: ${number_of_text}) AS amounts
    FROM (${ok_records}) WHERE feed = 'income'
)
