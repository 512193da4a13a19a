-- The blood-pressure table an upsert stream over every fetch ends with: the batch view itself.
SELECT * FROM @flatten_blood_pressure@
