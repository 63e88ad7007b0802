-- A census of the members in each feed's records.
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_records FROM (${ok_records})
)
SELECT records.feed, member.key AS member_name, count(*) AS present_count,
    count(*) FILTER (member.type = 'NULL') AS null_count, any_value(feed_records) - count(*) AS absent_count,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at, count(mapped.feed) > 0 AS is_mapped
FROM records
JOIN LATERAL json_each(record) AS member ON true
LEFT JOIN (${mapped_members}) mapped ON mapped.feed = records.feed AND mapped.member_name = member.key
GROUP BY records.feed, member.key
