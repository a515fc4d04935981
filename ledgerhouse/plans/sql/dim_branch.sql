-- One row per (branch code, branch name) spelling pair of the card and loan
-- extracts, both compared ignoring case, NULL codes dropped, keyed by the
-- hash of the code (a code with two names keeps both rows).
WITH raw AS (
    SELECT CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS code, CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS name FROM card_account
    UNION ALL
    SELECT CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS code, CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS name FROM loan_account
), g AS (
    SELECT min(code) AS branch_code, min(name) AS branch_name
    FROM raw WHERE code IS NOT NULL GROUP BY upper(code), upper(name)
)
SELECT upper(md5(upper(coalesce(substr(branch_code, 1, 255), '^^')))) AS branch_sk, branch_code, branch_name
FROM g
