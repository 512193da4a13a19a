-- The fitness-age table an upsert stream over every daily bundle ends with: the batch view itself.
SELECT * FROM @fitness_age_daily@
