-- App events with planted faults, keyed by (event id, time text): a 2% draw
-- clears the name, a 1% draw moves a readable time back one to four days,
-- written without a fraction of a second.
WITH raw AS (
    SELECT
        CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g') END AS EVENT_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER,
        CASE WHEN ACTIVITY_NAME IS NULL OR ACTIVITY_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ACTIVITY_NAME, '^\s+|\s+$', '', 'g') END AS ACTIVITY_NAME,
        CASE WHEN ACTIVITY_TIMESTAMP IS NULL OR ACTIVITY_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ACTIVITY_TIMESTAMP, '^\s+|\s+$', '', 'g') END AS ACTIVITY_TIMESTAMP
    FROM online_activity
), drawn AS (
    SELECT *, try_cast(ACTIVITY_TIMESTAMP AS TIMESTAMP) AS ts,
        CAST(('0x' || substr(md5('99|name_null|' || coalesce(EVENT_ID, '') || '|' || coalesce(ACTIVITY_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_name,
        CAST(('0x' || substr(md5('99|late_days|' || coalesce(EVENT_ID, '') || '|' || coalesce(ACTIVITY_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_days,
        CAST(('0x' || substr(md5('99|late|' || coalesce(EVENT_ID, '') || '|' || coalesce(ACTIVITY_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_late
    FROM raw
)
SELECT EVENT_ID, CUSTOMER_NUMBER,
    CASE WHEN u_name < 0.02 THEN NULL ELSE ACTIVITY_NAME END AS ACTIVITY_NAME,
    CASE WHEN u_late < 0.01 AND ts IS NOT NULL
         THEN strftime(ts - INTERVAL (CAST(1 + floor(u_days * 4) AS INTEGER)) DAY, '%Y-%m-%d %H:%M:%S')
         ELSE ACTIVITY_TIMESTAMP END AS ACTIVITY_TIMESTAMP
FROM drawn
