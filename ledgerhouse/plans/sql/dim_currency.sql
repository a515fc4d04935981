-- One row per currency code of the transactions (a missing currency is
-- domestic VND), compared ignoring case, with its hash key, name and
-- domestic flag.
WITH raw AS (
    SELECT coalesce(
        CASE WHEN CURRENCY IS NULL OR CURRENCY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(CURRENCY, '^\s+|\s+$', '', 'g'), 1, 10) END,
        'VND') AS code
    FROM online_txn
), g AS (
    SELECT min(code) AS currency_code FROM raw GROUP BY upper(code)
)
SELECT upper(md5(upper(coalesce(substr(currency_code, 1, 255), '^^')))) AS currency_sk,
    currency_code,
    CASE upper(currency_code) WHEN 'VND' THEN 'Vietnamese Dong' WHEN 'USD' THEN 'US Dollar'
        WHEN 'EUR' THEN 'Euro' WHEN 'GBP' THEN 'British Pound' ELSE 'Other' END AS currency_name,
    CASE WHEN upper(currency_code) = 'VND' THEN 1 ELSE 0 END AS is_domestic
FROM g
