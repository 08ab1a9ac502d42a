{{ archive_series }},
lines AS (FROM profile_samples)
