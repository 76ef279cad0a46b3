SELECT * FROM silver_strict
WHERE SOURCE_SYSTEM IN (SELECT source_system FROM source_feeds WHERE approved)
