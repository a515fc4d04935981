-- Card satellite rows: one per card record, status upper-cased, issue date
-- read from yyyy-MM-dd (optionally with a time) or yyyyMMdd text, and the
-- change hash over type, subtype, branch code, issue date and status.
WITH raw AS (
    SELECT
        CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS card_id,
        CASE WHEN CARD_TYPE IS NULL OR CARD_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(CARD_TYPE, '^\s+|\s+$', '', 'g'), 1, 20) END AS card_type,
        CASE WHEN ISSUE_DATE IS NULL OR ISSUE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE regexp_replace(ISSUE_DATE, '^\s+|\s+$', '', 'g') END AS issue_text,
        CASE WHEN STATUS IS NULL OR STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(STATUS, '^\s+|\s+$', '', 'g'), 1, 20) END AS status_text,
        CASE WHEN CARD_SUBTYPE IS NULL OR CARD_SUBTYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(CARD_SUBTYPE, '^\s+|\s+$', '', 'g'), 1, 50) END AS card_subtype,
        CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS branch_code,
        CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS branch_name
    FROM card_account
), clean AS (
    SELECT card_id, card_type, card_subtype, branch_code, branch_name, upper(status_text) AS status,
        CASE WHEN regexp_matches(issue_text, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(issue_text, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(issue_text, '^\d{8}$')
                 THEN CAST(try_strptime(issue_text, '%Y%m%d') AS DATE) END AS issue_date
    FROM raw
)
SELECT upper(md5(upper(coalesce(substr(card_id, 1, 255), '^^')))) AS card_hk,
    upper(md5(
        coalesce(substr(card_type, 1, 255), '^^') || '||' || coalesce(substr(card_subtype, 1, 255), '^^') || '||'
        || coalesce(substr(branch_code, 1, 255), '^^') || '||' || coalesce(strftime(issue_date, '%Y-%m-%d'), '^^')
        || '||' || coalesce(substr(status, 1, 255), '^^')
    )) AS hash_diff,
    card_type, card_subtype, branch_code, branch_name, issue_date, status,
    'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM clean
