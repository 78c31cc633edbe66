SELECT feed, make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS edits,
    count(*) FILTER (change_type = 'delete') AS deletes, count(DISTINCT record) AS records,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_edits
FROM (
    SELECT 'names' AS feed, change_id, changed_at, received_at, change_type, nconst AS record FROM name_changes
    UNION SELECT 'titles', change_id, changed_at, received_at, change_type, tconst FROM title_changes
)
GROUP BY feed, change_day
