-- Transactions with planted faults, keyed by (transaction id, time text): 3%
-- amounts replaced by 0, -1, -100 or -999, 1% sub-categories replaced by one
-- that fits no category, and 0.5% times cleared.
WITH raw AS (
    SELECT
        CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g') END AS TXN_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER,
        CASE WHEN TRANS_LV1 IS NULL OR TRANS_LV1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_LV1, '^\s+|\s+$', '', 'g') END AS TRANS_LV1,
        CASE WHEN TRANS_LV2 IS NULL OR TRANS_LV2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_LV2, '^\s+|\s+$', '', 'g') END AS TRANS_LV2,
        CASE WHEN TRANS_AMOUNT IS NULL OR TRANS_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_AMOUNT, '^\s+|\s+$', '', 'g') END AS TRANS_AMOUNT,
        CASE WHEN TRANS_TIMESTAMP IS NULL OR TRANS_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_TIMESTAMP, '^\s+|\s+$', '', 'g') END AS TRANS_TIMESTAMP,
        CASE WHEN CURRENCY IS NULL OR CURRENCY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CURRENCY, '^\s+|\s+$', '', 'g') END AS CURRENCY,
        CASE WHEN FIN_INST_ID IS NULL OR FIN_INST_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(FIN_INST_ID, '^\s+|\s+$', '', 'g') END AS FIN_INST_ID,
        CASE WHEN FIN_INST_NAME IS NULL OR FIN_INST_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(FIN_INST_NAME, '^\s+|\s+$', '', 'g') END AS FIN_INST_NAME
    FROM online_txn
), drawn AS (
    SELECT *,
        CAST(('0x' || substr(md5('99|amount|' || coalesce(TXN_ID, '') || '|' || coalesce(TRANS_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_amount,
        CAST(('0x' || substr(md5('99|amount_pick|' || coalesce(TXN_ID, '') || '|' || coalesce(TRANS_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_pick,
        CAST(('0x' || substr(md5('99|lv2|' || coalesce(TXN_ID, '') || '|' || coalesce(TRANS_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_lv2,
        CAST(('0x' || substr(md5('99|time_null|' || coalesce(TXN_ID, '') || '|' || coalesce(TRANS_TIMESTAMP, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_time
    FROM raw
)
SELECT TXN_ID, CUSTOMER_NUMBER, TRANS_LV1,
    CASE WHEN u_lv2 < 0.01 THEN 'Unknown_Service' ELSE TRANS_LV2 END AS TRANS_LV2,
    CASE WHEN u_amount < 0.03 THEN ['0', '-1', '-100', '-999'][CAST(floor(u_pick * 4) AS INTEGER) + 1]
         ELSE TRANS_AMOUNT END AS TRANS_AMOUNT,
    CASE WHEN u_time < 0.005 THEN NULL ELSE TRANS_TIMESTAMP END AS TRANS_TIMESTAMP,
    CURRENCY, FIN_INST_ID, FIN_INST_NAME
FROM drawn
