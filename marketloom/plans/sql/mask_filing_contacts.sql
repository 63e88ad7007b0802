-- Each filing's contact as compliance, research and guests see it.
WITH contacts AS (
    SELECT filing_id, ticker, contact.*, regexp_extract(contact.phone, '([0-9][^0-9]*){0,4}$') AS phone_end
    FROM (${latest_fetches})
)
SELECT filing_id, 'compliance' AS role_name, ticker, full_name, email, phone FROM contacts
UNION ALL
SELECT filing_id, 'research', ticker, sha256(full_name),
    CASE contains(email, '@') WHEN true THEN '***@' || string_split(email, '@')[-1] WHEN false THEN '***' END,
    regexp_replace(left(phone, length(phone) - length(phone_end)), '[0-9]', '*', 'g') || phone_end
FROM contacts
UNION ALL
SELECT filing_id, 'guest', ticker, NULL, NULL, NULL FROM contacts
