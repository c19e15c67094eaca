-- The athlete landing columns, unchanged, stamped with the load time and source name.
SELECT athlete_id, name, sex, country_noc, height, weight, sport, age,
       TIMESTAMPTZ '{as_of}' AS ingestion_timestamp, 'athlete_bio.parquet' AS source_file
FROM athlete_bio
