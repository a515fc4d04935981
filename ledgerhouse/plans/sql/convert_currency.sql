-- VND transaction amounts expressed in each transaction's currency, rounded
-- half up to cents (integer cents arithmetic).
WITH raw AS (
    SELECT
        CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
             '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS txn_id,
        CASE WHEN CURRENCY IS NULL OR CURRENCY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(CURRENCY, '^\s+|\s+$', '', 'g'), 1, 10) END AS currency,
        CASE WHEN TRANS_AMOUNT IS NULL OR TRANS_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
             '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_AMOUNT, '^\s+|\s+$', '', 'g') END AS amount_text
    FROM online_txn
), typed AS (
    SELECT txn_id, currency,
        CASE WHEN regexp_matches(amount_text, '^[+-]?\d+(\.\d+)?$') THEN try_cast(amount_text AS DECIMAL(18, 2)) END
            AS amount
    FROM raw
), cents AS (
    SELECT *, CAST(round(amount * 100) AS HUGEINT) AS c,
        CASE upper(currency) WHEN 'USD' THEN 25450 WHEN 'EUR' THEN 27600 WHEN 'GBP' THEN 32100 END AS rate
    FROM typed
)
SELECT txn_id, upper(currency) AS currency,
    CASE WHEN rate IS NULL THEN amount
         ELSE CAST(CAST(sign(c) * ((abs(c) * 2 + rate) // (2 * rate)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2))
    END AS trans_amount
FROM cents
