-- One row per app event id, compared ignoring case, with its MD5 hash key.
WITH raw AS (
    SELECT CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
                '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE substr(regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
    FROM online_activity
), g AS (
    SELECT min(k) AS event_id FROM raw GROUP BY upper(k)
)
SELECT upper(md5(upper(coalesce(substr(event_id, 1, 255), '^^')))) AS activity_hk,
    event_id, 'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM g
