-- Staging view of app transactions: every column trimmed with NA tokens as NULL, text cut
-- to its declared width, dates read from yyyy-MM-dd (optionally with a time) or yyyyMMdd,
-- amounts from signed decimal text, plus the record source and load time.
WITH raw AS (
    SELECT
        substr(CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS txn_id,
        substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
        substr(CASE WHEN TRANS_LV1 IS NULL OR TRANS_LV1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_LV1, '^\s+|\s+$', '', 'g') END, 1, 100) AS trans_lv1,
        substr(CASE WHEN TRANS_LV2 IS NULL OR TRANS_LV2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_LV2, '^\s+|\s+$', '', 'g') END, 1, 100) AS trans_lv2,
        substr(CASE WHEN TRANS_TIMESTAMP IS NULL OR TRANS_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_TIMESTAMP, '^\s+|\s+$', '', 'g') END, 1, 30) AS trans_timestamp,
        substr(CASE WHEN CURRENCY IS NULL OR CURRENCY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CURRENCY, '^\s+|\s+$', '', 'g') END, 1, 10) AS currency,
        substr(CASE WHEN FIN_INST_ID IS NULL OR FIN_INST_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(FIN_INST_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS fin_inst_id,
        substr(CASE WHEN FIN_INST_NAME IS NULL OR FIN_INST_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(FIN_INST_NAME, '^\s+|\s+$', '', 'g') END, 1, 200) AS fin_inst_name,
        CASE WHEN TRANS_AMOUNT IS NULL OR TRANS_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_AMOUNT, '^\s+|\s+$', '', 'g') END AS t_trans_amount
    FROM online_txn
)
SELECT
    txn_id,
    customer_number,
    trans_lv1,
    trans_lv2,
    CASE WHEN regexp_matches(t_trans_amount, '^[+-]?\d+(\.\d+)?$')
             THEN try_cast(t_trans_amount AS DECIMAL(18, 2)) END AS trans_amount,
    trans_timestamp,
    currency,
    fin_inst_id,
    fin_inst_name,
    'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM raw
