-- The newest raw bronze row per non-NULL athlete id, with the full tie order.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY ingestion_timestamp DESC NULLS LAST,
                 name ASC NULLS LAST, sex ASC NULLS LAST, country_noc ASC NULLS LAST,
                 height ASC NULLS LAST, weight ASC NULLS LAST, sport ASC NULLS LAST,
                 age ASC NULLS LAST, source_file ASC NULLS LAST
    ) AS rn
    FROM athlete_bio
    WHERE athlete_id IS NOT NULL
)
WHERE rn = 1
