-- An expression: the well-formed date in `text`, else null.
CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(text AS DATE) END
