-- Staging view of monthly deposit account rows: every column trimmed with NA tokens as NULL, text cut
-- to its declared width, dates read from yyyy-MM-dd (optionally with a time) or yyyyMMdd,
-- amounts from signed decimal text, plus the record source and load time.
WITH raw AS (
    SELECT
        substr(CASE WHEN ACCOUNT_ID IS NULL OR ACCOUNT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ACCOUNT_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS account_id,
        substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
        substr(CASE WHEN ACCOUNT_TYPE IS NULL OR ACCOUNT_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ACCOUNT_TYPE, '^\s+|\s+$', '', 'g') END, 1, 20) AS account_type,
        CASE WHEN MONTH IS NULL OR MONTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(MONTH, '^\s+|\s+$', '', 'g') END AS t_snapshot_month,
        CASE WHEN BALANCE IS NULL OR BALANCE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BALANCE, '^\s+|\s+$', '', 'g') END AS t_balance,
        CASE WHEN OPEN_DATE IS NULL OR OPEN_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(OPEN_DATE, '^\s+|\s+$', '', 'g') END AS t_open_date,
        CASE WHEN CLOSE_DATE IS NULL OR CLOSE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CLOSE_DATE, '^\s+|\s+$', '', 'g') END AS t_close_date
    FROM deposit_account
)
SELECT
    account_id,
    customer_number,
    CASE WHEN regexp_matches(t_snapshot_month, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN CAST(try_strptime(substr(t_snapshot_month, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(t_snapshot_month, '^\d{8}$') THEN CAST(try_strptime(t_snapshot_month, '%Y%m%d') AS DATE) END AS snapshot_month,
    account_type,
    CASE WHEN regexp_matches(t_balance, '^[+-]?\d+(\.\d+)?$')
             THEN try_cast(t_balance AS DECIMAL(18, 2)) END AS balance,
    CASE WHEN regexp_matches(t_open_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN CAST(try_strptime(substr(t_open_date, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(t_open_date, '^\d{8}$') THEN CAST(try_strptime(t_open_date, '%Y%m%d') AS DATE) END AS open_date,
    CASE WHEN regexp_matches(t_close_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN CAST(try_strptime(substr(t_close_date, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(t_close_date, '^\d{8}$') THEN CAST(try_strptime(t_close_date, '%Y%m%d') AS DATE) END AS close_date,
    'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM raw
