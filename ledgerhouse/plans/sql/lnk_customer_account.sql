-- One row per (customer number, deposit account id) pair, both compared ignoring case,
-- with the pair's hash key and each parent's hash key.
WITH raw AS (
    SELECT
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS c,
        CASE WHEN ACCOUNT_ID IS NULL OR ACCOUNT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(ACCOUNT_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS e
    FROM deposit_account
), g AS (
    SELECT min(c) AS c, min(e) AS e FROM raw GROUP BY upper(c), upper(e)
)
SELECT upper(md5(upper(coalesce(substr(c, 1, 255), '^^') || '||' || coalesce(substr(e, 1, 255), '^^'))))
        AS lnk_customer_account_hk,
    upper(md5(upper(coalesce(substr(c, 1, 255), '^^')))) AS customer_hk,
    upper(md5(upper(coalesce(substr(e, 1, 255), '^^')))) AS account_hk,
    'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM g
