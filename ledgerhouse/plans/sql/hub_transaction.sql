-- One row per transaction id of the online_txn extract, compared ignoring case, with the MD5
-- hash key of its upper-cased text.
WITH raw AS (
    SELECT CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE substr(regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
    FROM online_txn
), g AS (
    SELECT min(k) AS txn_id FROM raw GROUP BY upper(k)
)
SELECT upper(md5(upper(coalesce(substr(txn_id, 1, 255), '^^')))) AS transaction_hk,
    txn_id, 'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM g
