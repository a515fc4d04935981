-- Transaction satellite rows: upper-cased categories, non-positive amounts
-- cleared and flagged, times parsed by shape, category mismatches flagged,
-- and the change hash over the cleansed values.
WITH raw AS (
    SELECT
        CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
             '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS txn_id,
        CASE WHEN TRANS_LV1 IS NULL OR TRANS_LV1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(TRANS_LV1, '^\s+|\s+$', '', 'g'), 1, 100) END AS lv1,
        CASE WHEN TRANS_LV2 IS NULL OR TRANS_LV2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(TRANS_LV2, '^\s+|\s+$', '', 'g'), 1, 100) END AS lv2,
        CASE WHEN TRANS_AMOUNT IS NULL OR TRANS_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
             '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TRANS_AMOUNT, '^\s+|\s+$', '', 'g') END AS amount_text,
        CASE WHEN TRANS_TIMESTAMP IS NULL OR TRANS_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
             '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(TRANS_TIMESTAMP, '^\s+|\s+$', '', 'g'), 1, 30) END AS ts_text,
        CASE WHEN CURRENCY IS NULL OR CURRENCY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(CURRENCY, '^\s+|\s+$', '', 'g'), 1, 10) END AS currency,
        CASE WHEN FIN_INST_ID IS NULL OR FIN_INST_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
             '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(FIN_INST_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS fin_inst_id,
        CASE WHEN FIN_INST_NAME IS NULL OR FIN_INST_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
             '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE substr(regexp_replace(FIN_INST_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS fin_inst_name
    FROM online_txn
), typed AS (
    SELECT txn_id, upper(lv1) AS trans_lv1, upper(lv2) AS trans_lv2, currency, fin_inst_id, fin_inst_name, ts_text,
        CASE WHEN regexp_matches(amount_text, '^[+-]?\d+(\.\d+)?$') THEN try_cast(amount_text AS DECIMAL(18, 2)) END
            AS amount,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$')
             THEN try_cast(ts_text AS TIMESTAMP) END AS ts
    FROM raw
), clean AS (
    SELECT *,
        CASE WHEN amount <= 0 THEN NULL ELSE amount END AS trans_amount,
        CASE WHEN amount <= 0 THEN 1 ELSE 0 END AS is_amount_suspect,
        CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END AS is_timestamp_null,
        CASE WHEN (trans_lv1 = 'PAYMENT' AND starts_with(trans_lv2, 'TRANSFER'))
               OR (trans_lv1 = 'TRANSFER' AND starts_with(trans_lv2, 'PAYMENT'))
               OR (trans_lv1 = 'WITHDRAWAL' AND starts_with(trans_lv2, 'DEPOSIT')) THEN 1 ELSE 0 END AS is_lv_mismatch
    FROM typed
)
SELECT upper(md5(upper(coalesce(substr(txn_id, 1, 255), '^^')))) AS transaction_hk,
    upper(md5(
        coalesce(substr(trans_lv1, 1, 255), '^^') || '||' || coalesce(substr(trans_lv2, 1, 255), '^^') || '||'
        || coalesce(CAST(trans_amount AS VARCHAR), '^^') || '||'
        || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '0', '^^') || '||'
        || coalesce(substr(currency, 1, 255), '^^') || '||' || coalesce(substr(fin_inst_id, 1, 255), '^^')
    )) AS hash_diff,
    trans_lv1, trans_lv2, trans_amount, ts AS trans_timestamp, currency, fin_inst_id, fin_inst_name,
    is_amount_suspect, is_timestamp_null, is_lv_mismatch,
    'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM clean
