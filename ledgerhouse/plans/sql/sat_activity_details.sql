-- App event satellite rows: one per event record, the time parsed when it
-- has a valid yyyy-MM-dd[ HH:mm[:ss[.fraction]]] shape, flags for a missing
-- name, a missing time and a present but unreadable time, and the change
-- hash over name and time.
WITH raw AS (
    SELECT
        CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS event_id,
        CASE WHEN ACTIVITY_NAME IS NULL OR ACTIVITY_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(ACTIVITY_NAME, '^\s+|\s+$', '', 'g'), 1, 100) END AS activity_name,
        CASE WHEN ACTIVITY_TIMESTAMP IS NULL OR ACTIVITY_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(ACTIVITY_TIMESTAMP, '^\s+|\s+$', '', 'g'), 1, 30) END AS ts_text
    FROM online_activity
), clean AS (
    SELECT event_id, activity_name, ts_text,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$')
             THEN try_cast(ts_text AS TIMESTAMP) END AS ts
    FROM raw
)
SELECT upper(md5(upper(coalesce(substr(event_id, 1, 255), '^^')))) AS activity_hk,
    upper(md5(
        coalesce(substr(activity_name, 1, 255), '^^') || '||'
        || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '0', '^^')
    )) AS hash_diff,
    activity_name, ts AS activity_timestamp,
    CASE WHEN activity_name IS NULL THEN 1 ELSE 0 END AS is_activity_name_null,
    CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END AS is_timestamp_null,
    CASE WHEN ts_text IS NOT NULL AND ts IS NULL THEN 1 ELSE 0 END AS is_timestamp_unparseable,
    'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM clean
