-- One row per loan id of the loan_account extract, compared ignoring case, with the MD5
-- hash key of its upper-cased text.
WITH raw AS (
    SELECT CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE substr(regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
    FROM loan_account
), g AS (
    SELECT min(k) AS loan_id FROM raw GROUP BY upper(k)
)
SELECT upper(md5(upper(coalesce(substr(loan_id, 1, 255), '^^')))) AS loan_hk,
    loan_id, 'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM g
