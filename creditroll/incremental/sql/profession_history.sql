WITH states AS (
    SELECT nconst, NULL AS valid_from, true AS present, primaryProfession FROM name_basics
    UNION ALL
    SELECT nconst, changed_at, change_type <> 'delete', CASE WHEN change_type <> 'delete' THEN primaryProfession END
    FROM name_changes
    QUALIFY row_number() OVER (PARTITION BY nconst, changed_at ORDER BY change_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY (present, primaryProfession) IS DISTINCT FROM
        lag((present, primaryProfession)) OVER (PARTITION BY nconst ORDER BY valid_from NULLS FIRST)
)
SELECT nconst, (count(*) FILTER (present) OVER timeline)::INTEGER AS version, primaryProfession, valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY nconst ORDER BY valid_from NULLS FIRST)
QUALIFY present
