-- Each annual net margin's place within its sector and year.
WITH years AS (
    SELECT ticker, year(fiscal_date_ending)::INT AS fiscal_year, net_margin
    FROM (${gold_financial_metrics})
    WHERE report_type = 'ANNUAL'
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY fiscal_date_ending DESC) = 1
)
SELECT ticker, fiscal_year, sector, net_margin, count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY net_margin DESC) AS margin_rank,
    (rank() OVER (peers ORDER BY net_margin) - 1) / peer_count AS share_below,
    median(net_margin) OVER peers AS sector_median
FROM years JOIN (${current_companies}) ON symbol = ticker
WHERE net_margin IS NOT NULL AND sector NOT IN ('', 'None')
WINDOW peers AS (PARTITION BY sector, fiscal_year)
