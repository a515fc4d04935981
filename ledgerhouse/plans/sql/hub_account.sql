-- One row per deposit account id of the deposit_account extract, compared ignoring case, with the MD5
-- hash key of its upper-cased text.
WITH raw AS (
    SELECT CASE WHEN ACCOUNT_ID IS NULL OR ACCOUNT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE substr(regexp_replace(ACCOUNT_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
    FROM deposit_account
), g AS (
    SELECT min(k) AS account_id FROM raw GROUP BY upper(k)
)
SELECT upper(md5(upper(coalesce(substr(account_id, 1, 255), '^^')))) AS account_hk,
    account_id, 'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM g
