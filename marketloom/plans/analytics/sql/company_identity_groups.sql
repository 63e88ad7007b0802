-- The groups of linked names, by following every link from every name.
WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT list_transform([symbol, entity], lambda name: nullif(
            translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')) AS names,
        CASE WHEN regexp_full_match(cik, '[0-9]+') THEN nullif(ltrim(cik, '0'), '') END AS filer
    FROM (
        SELECT symbol, symbol AS entity, cik FROM company_overview_raw
        UNION SELECT key_entity, entity, record ->> '$.CIK' FROM (${ok_records}) WHERE feed = 'overview'
    )
),
links AS MATERIALIZED (
    SELECT names[1] AS source, names[2] AS target FROM sightings
    UNION SELECT names[2], names[1] FROM sightings
    UNION SELECT a.names[1], b.names[1] FROM sightings a JOIN sightings b USING (filer)
),
reached AS (
    SELECT source AS symbol, source AS name FROM links WHERE source IS NOT NULL
    UNION
    SELECT symbol, target FROM reached JOIN links ON source = name WHERE target IS NOT NULL
)
SELECT symbol, min(name) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
