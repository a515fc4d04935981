-- Staging view of card records: every column trimmed with NA tokens as NULL, text cut
-- to its declared width, dates read from yyyy-MM-dd (optionally with a time) or yyyyMMdd,
-- amounts from signed decimal text, plus the record source and load time.
WITH raw AS (
    SELECT
        substr(CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS card_id,
        substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
        substr(CASE WHEN CARD_TYPE IS NULL OR CARD_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_TYPE, '^\s+|\s+$', '', 'g') END, 1, 20) AS card_type,
        substr(CASE WHEN STATUS IS NULL OR STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(STATUS, '^\s+|\s+$', '', 'g') END, 1, 20) AS status,
        substr(CASE WHEN CARD_SUBTYPE IS NULL OR CARD_SUBTYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_SUBTYPE, '^\s+|\s+$', '', 'g') END, 1, 50) AS card_subtype,
        substr(CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g') END, 1, 20) AS branch_code,
        substr(CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g') END, 1, 200) AS branch_name,
        CASE WHEN ISSUE_DATE IS NULL OR ISSUE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ISSUE_DATE, '^\s+|\s+$', '', 'g') END AS t_issue_date
    FROM card_account
)
SELECT
    card_id,
    customer_number,
    card_type,
    CASE WHEN regexp_matches(t_issue_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN CAST(try_strptime(substr(t_issue_date, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(t_issue_date, '^\d{8}$') THEN CAST(try_strptime(t_issue_date, '%Y%m%d') AS DATE) END AS issue_date,
    status,
    card_subtype,
    branch_code,
    branch_name,
    'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM raw
