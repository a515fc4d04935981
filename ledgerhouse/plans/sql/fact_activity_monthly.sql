-- Per known customer and month: events (valid time and name, one per event row
-- and link row), active days, first and last day, transfers, busiest weekday
-- (Sunday = 1, ties to the lowest) and events per active day; single load.
WITH raw_act AS (
    SELECT
        CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS e,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
             '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS c,
        CASE WHEN ACTIVITY_NAME IS NULL OR ACTIVITY_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
             '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(ACTIVITY_NAME, '^\s+|\s+$', '', 'g'), 1, 100) END AS name,
        CASE WHEN ACTIVITY_TIMESTAMP IS NULL OR ACTIVITY_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
             '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null',
             'None')
             THEN NULL ELSE substr(regexp_replace(ACTIVITY_TIMESTAMP, '^\s+|\s+$', '', 'g'), 1, 30) END AS t
    FROM online_activity
), events AS (
    SELECT upper(md5(upper(coalesce(e, '^^')))) AS activity_hk, name,
        CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$')
             THEN try_cast(t AS TIMESTAMP) END AS ts
    FROM raw_act
), link AS (
    SELECT upper(md5(upper(coalesce(min(c), '^^')))) AS customer_hk,
        upper(md5(upper(coalesce(min(e), '^^')))) AS activity_hk
    FROM raw_act GROUP BY upper(c), upper(e)
), customers AS (
    SELECT upper(md5(upper(coalesce(min(k), '^^')))) AS customer_hk, min(k) AS customer_number
    FROM (SELECT CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                 '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan',
                 'null', 'None')
                 THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
          FROM customer_profile)
    GROUP BY upper(k)
), joined AS (
    SELECT cu.customer_number, CAST(ev.ts AS DATE) AS d, ev.name
    FROM events ev
    JOIN link l ON l.activity_hk = ev.activity_hk
    JOIN customers cu ON cu.customer_hk = l.customer_hk
    WHERE ev.ts IS NOT NULL AND ev.name IS NOT NULL
), monthly AS (
    SELECT customer_number, strftime(d, '%Y-%m') AS activity_month, count(*) AS total_events,
        count(DISTINCT d) AS active_days, min(d) AS first_activity_date, max(d) AS last_activity_date,
        count(*) FILTER (WHERE upper(name) = 'TRANSFER_VIB_ACCOUNT') AS transfer_vib_count
    FROM joined GROUP BY 1, 2
), weekdays AS (
    SELECT customer_number, strftime(d, '%Y-%m') AS activity_month, dayofweek(d) + 1 AS dow, count(*) AS n
    FROM joined GROUP BY 1, 2, 3
), peak AS (
    SELECT *, row_number() OVER (PARTITION BY customer_number, activity_month ORDER BY n DESC, dow) AS rn
    FROM weekdays
)
SELECT upper(md5(upper(m.customer_number || '||' || m.activity_month))) AS fact_activity_monthly_sk,
    m.customer_number AS customer_id,
    upper(md5(upper(m.customer_number || '||2025-01-01 00:00:00.0000000'))) AS customer_sk,
    CAST(replace(m.activity_month, '-', '') || '01' AS INTEGER) AS date_id,
    m.activity_month, m.total_events, m.active_days, m.first_activity_date, m.last_activity_date,
    m.transfer_vib_count,
    ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][p.dow] AS peak_weekday,
    p.n AS peak_weekday_count,
    CAST(m.total_events AS DOUBLE) / m.active_days AS avg_events_per_active_day
FROM monthly m JOIN peak p ON p.customer_number = m.customer_number AND p.activity_month = m.activity_month
WHERE p.rn = 1
