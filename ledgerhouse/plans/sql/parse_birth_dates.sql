-- Distinct birth-date texts of the customer master (NA tokens removed, trimmed,
-- cut to 20 characters) and the date each reads as; the first matching shape decides.
WITH raw AS (
    SELECT CASE WHEN DATE_OF_BIRTH IS NULL OR DATE_OF_BIRTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
                '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE regexp_replace(DATE_OF_BIRTH, '^\s+|\s+$', '', 'g') END AS t
    FROM customer_profile
), texts AS (
    SELECT DISTINCT substr(t, 1, 20) AS date_of_birth FROM raw WHERE t IS NOT NULL
)
SELECT date_of_birth,
    CASE
        WHEN regexp_matches(date_of_birth, '^\d{4}-\d{2}-\d{2} ')
            THEN CAST(try_strptime(substr(date_of_birth, 1, 10), '%Y-%m-%d') AS DATE)
        WHEN length(date_of_birth) = 8 AND strpos(date_of_birth, '-') = 0 AND strpos(date_of_birth, '/') = 0
            THEN CASE WHEN regexp_matches(date_of_birth, '^\d{8}$')
                      THEN CAST(try_strptime(date_of_birth, '%Y%m%d') AS DATE) END
        WHEN regexp_matches(date_of_birth, '^\d{2}/\d{2}/\d{4}$')
            THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE)
        WHEN regexp_matches(date_of_birth, '^\d{2}-\d{2}-\d{4}$') AND CAST(substr(date_of_birth, 1, 2) AS INTEGER) > 12
            THEN CAST(try_strptime(date_of_birth, '%d-%m-%Y') AS DATE)
        WHEN regexp_matches(date_of_birth, '^\d{2}-\d{2}-\d{4}$')
            THEN CAST(try_strptime(date_of_birth, '%m-%d-%Y') AS DATE)
    END AS birth_date
FROM texts
