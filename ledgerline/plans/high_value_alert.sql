SELECT count(*) FILTER (WHERE HIGH_VALUE) AS high_value_count,
       count(*) FILTER (WHERE HIGH_VALUE IS NULL) AS unpriced_count,
       CAST(100 AS BIGINT) AS max_expected,
       count(*) FILTER (WHERE HIGH_VALUE) > 100 AS alert
FROM flag_high_value
