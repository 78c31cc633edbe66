-- Each edited person's state at the end of a day is compared with their state at the end of the day before.
WITH day_ends AS (
    SELECT nconst, NULL AS day, primaryProfession AS held FROM name_basics
    UNION ALL
    SELECT nconst, make_timestamp(epoch_us(changed_at))::DATE AS day,
        CASE WHEN change_type <> 'delete' THEN primaryProfession END
    FROM name_changes
    QUALIFY row_number() OVER (PARTITION BY nconst, day ORDER BY changed_at DESC, change_id DESC) = 1
), moves AS (
    SELECT day, held, 1 AS step FROM day_ends
    UNION ALL
    SELECT day, lag(held) OVER (PARTITION BY nconst ORDER BY day NULLS FIRST), -1 FROM day_ends
)
SELECT knownForProfession, day, sum(step)::BIGINT AS net_change,
    (sum(sum(step)) OVER (PARTITION BY knownForProfession ORDER BY day NULLS FIRST))::BIGINT AS people
FROM (SELECT day, step, unnest(list_distinct(string_split(held, ','))) AS knownForProfession FROM moves)
WHERE knownForProfession NOT IN ('', '\N')
GROUP BY knownForProfession, day
QUALIFY day IS NOT NULL AND net_change <> 0
