-- The cleaned filings without e-mail addresses and phone numbers.
WITH pieces AS (
    SELECT filing_id,
        regexp_split_to_array(clean_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS around_emails,
        -- Cleaned text has no line breaks or tabs, so these can mark the starts and ends of runs of digits.
        regexp_replace(array_to_string(around_emails, '[EMAIL]'), '([0-9]+)', chr(9) || '\1' || chr(10), 'g')
            AS marked,
        regexp_split_to_array(
            replace(marked, chr(10) || '(', chr(10) || chr(13)),
            '(\t\d{3}\n-\t\d{3}\n-|\t\d{3}\n\.\t\d{3}\n\.|\(\t\d{3}\n\) \t\d{3}\n-)\t\d{4}\n') AS around_phones
    FROM (${silver_filings})
)
SELECT filing_id,
    translate(array_to_string(around_phones, '[PHONE]'), chr(13) || chr(9) || chr(10), '(') AS redacted_text,
    (len(around_emails) - 1)::INT AS email_count, (len(around_phones) - 1)::INT AS phone_count
FROM pieces
