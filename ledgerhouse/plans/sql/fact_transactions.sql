-- Transaction-grain fact: each satellite row joined to its transaction hub
-- row, through the link to the customer's current dimension row, and to the
-- currency (a missing currency is VND) and bank dimensions by the hash of the
-- code; a bank id with two name spellings repeats its transactions.
WITH sat AS (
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
), hub AS (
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
), lnk AS (
    WITH raw AS (
        SELECT
            CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS c,
            CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE substr(regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS e
        FROM online_txn
    ), g AS (
        SELECT min(c) AS c, min(e) AS e FROM raw GROUP BY upper(c), upper(e)
    )
    SELECT upper(md5(upper(coalesce(substr(c, 1, 255), '^^') || '||' || coalesce(substr(e, 1, 255), '^^'))))
            AS lnk_customer_transaction_hk,
        upper(md5(upper(coalesce(substr(c, 1, 255), '^^')))) AS customer_hk,
        upper(md5(upper(coalesce(substr(e, 1, 255), '^^')))) AS transaction_hk,
        'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM g
), hubc AS (
    WITH raw AS (
        SELECT CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                    '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan',
                    'null', 'None')
                    THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
        FROM customer_profile
    ), g AS (
        SELECT min(k) AS customer_number FROM raw GROUP BY upper(k)
    )
    SELECT upper(md5(upper(coalesce(substr(customer_number, 1, 255), '^^')))) AS customer_hk,
        customer_number, 'CUSTOMERPROFILE' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM g
), dim AS (
    WITH hub AS (
        WITH raw AS (
            SELECT CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                        '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan',
                        'null', 'None')
                        THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
            FROM customer_profile
        ), g AS (
            SELECT min(k) AS customer_number FROM raw GROUP BY upper(k)
        )
        SELECT upper(md5(upper(coalesce(substr(customer_number, 1, 255), '^^')))) AS customer_hk,
            customer_number, 'CUSTOMERPROFILE' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
        FROM g
    ), sat AS (
        WITH staged AS (
            WITH raw AS (
                SELECT
                    substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
                    substr(CASE WHEN LEGAL_ID IS NULL OR LEGAL_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(LEGAL_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS legal_id,
                    substr(CASE WHEN CLIENT_SEX IS NULL OR CLIENT_SEX IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(CLIENT_SEX, '^\s+|\s+$', '', 'g') END, 1, 10) AS client_sex,
                    substr(CASE WHEN DATE_OF_BIRTH IS NULL OR DATE_OF_BIRTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(DATE_OF_BIRTH, '^\s+|\s+$', '', 'g') END, 1, 20) AS date_of_birth,
                    substr(CASE WHEN EB_REGISTER_CHANNEL IS NULL OR EB_REGISTER_CHANNEL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(EB_REGISTER_CHANNEL, '^\s+|\s+$', '', 'g') END, 1, 50) AS eb_register_channel,
                    substr(CASE WHEN SMS IS NULL OR SMS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(SMS, '^\s+|\s+$', '', 'g') END, 1, 10) AS sms,
                    substr(CASE WHEN VERIFY_METHOD IS NULL OR VERIFY_METHOD IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(VERIFY_METHOD, '^\s+|\s+$', '', 'g') END, 1, 50) AS verify_method,
                    substr(CASE WHEN STAFF_VIB IS NULL OR STAFF_VIB IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(STAFF_VIB, '^\s+|\s+$', '', 'g') END, 1, 10) AS staff_vib,
                    CASE WHEN CLIENT_CREATE_DATE IS NULL OR CLIENT_CREATE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(CLIENT_CREATE_DATE, '^\s+|\s+$', '', 'g') END AS t_client_create_date,
                    CASE WHEN IB_REGISTER_DATE IS NULL OR IB_REGISTER_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                         THEN NULL ELSE regexp_replace(IB_REGISTER_DATE, '^\s+|\s+$', '', 'g') END AS t_ib_register_date
                FROM customer_profile
            )
            SELECT
                customer_number,
                legal_id,
                client_sex,
                CASE WHEN regexp_matches(t_client_create_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                         THEN CAST(try_strptime(substr(t_client_create_date, 1, 10), '%Y-%m-%d') AS DATE)
                     WHEN regexp_matches(t_client_create_date, '^\d{8}$') THEN CAST(try_strptime(t_client_create_date, '%Y%m%d') AS DATE) END AS client_create_date,
                date_of_birth,
                CASE WHEN regexp_matches(t_ib_register_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                         THEN CAST(try_strptime(substr(t_ib_register_date, 1, 10), '%Y-%m-%d') AS DATE)
                     WHEN regexp_matches(t_ib_register_date, '^\d{8}$') THEN CAST(try_strptime(t_ib_register_date, '%Y%m%d') AS DATE) END AS ib_register_date,
                eb_register_channel,
                sms,
                verify_method,
                staff_vib,
                'CUSTOMERPROFILE' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
            FROM raw
        ), clean AS (
            SELECT upper(md5(upper(coalesce(substr(s.customer_number, 1, 255), '^^')))) AS customer_hk,
                CASE WHEN upper(s.client_sex) IN ('M', 'MALE', '1') THEN 'M'
                     WHEN upper(s.client_sex) IN ('F', 'FEMALE', '2') THEN 'F' ELSE 'U' END AS client_sex,
                CASE
                    WHEN regexp_matches(s.date_of_birth, '^\d{4}-\d{2}-\d{2} ')
                        THEN CAST(try_strptime(substr(s.date_of_birth, 1, 10), '%Y-%m-%d') AS DATE)
                    WHEN length(s.date_of_birth) = 8 AND strpos(s.date_of_birth, '-') = 0 AND strpos(s.date_of_birth, '/') = 0
                        THEN CASE WHEN regexp_matches(s.date_of_birth, '^\d{8}$')
                                  THEN CAST(try_strptime(s.date_of_birth, '%Y%m%d') AS DATE) END
                    WHEN regexp_matches(s.date_of_birth, '^\d{2}/\d{2}/\d{4}$')
                        THEN CAST(try_strptime(s.date_of_birth, '%m/%d/%Y') AS DATE)
                    WHEN regexp_matches(s.date_of_birth, '^\d{2}-\d{2}-\d{4}$') AND CAST(substr(s.date_of_birth, 1, 2) AS INTEGER) > 12
                        THEN CAST(try_strptime(s.date_of_birth, '%d-%m-%Y') AS DATE)
                    WHEN regexp_matches(s.date_of_birth, '^\d{2}-\d{2}-\d{4}$')
                        THEN CAST(try_strptime(s.date_of_birth, '%m-%d-%Y') AS DATE)
                END AS date_of_birth,
                s.legal_id, s.client_create_date, s.ib_register_date, s.eb_register_channel, s.sms, s.verify_method,
                s.staff_vib, s.record_source, s.load_ts
            FROM staged s
        ), hashed AS (
            SELECT customer_hk,
                upper(md5(
                    coalesce(substr(client_sex, 1, 255), '^^') || '||' || coalesce(strftime(date_of_birth, '%Y-%m-%d'), '^^')
                    || '||' || coalesce(substr(legal_id, 1, 255), '^^') || '||'
                    || coalesce(strftime(client_create_date, '%Y-%m-%d'), '^^') || '||'
                    || coalesce(strftime(ib_register_date, '%Y-%m-%d'), '^^') || '||'
                    || coalesce(substr(eb_register_channel, 1, 255), '^^') || '||' || coalesce(substr(sms, 1, 255), '^^')
                    || '||' || coalesce(substr(verify_method, 1, 255), '^^') || '||' || coalesce(substr(staff_vib, 1, 255), '^^')
                )) AS hash_diff,
                client_sex, date_of_birth, legal_id, client_create_date, ib_register_date, eb_register_channel, sms,
                verify_method, staff_vib, record_source, load_ts
            FROM clean
        )
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_hk ORDER BY load_ts, hash_diff) AS rn FROM hashed
        ) WHERE rn = 1
    )
    SELECT upper(md5(upper(
            coalesce(substr(h.customer_number, 1, 255), '^^') || '||'
            || coalesce(strftime(s.load_ts, '%Y-%m-%d %H:%M:%S.%f') || '0', '^^')))) AS dim_customer_sk,
        h.customer_number AS customer_id, s.client_sex, s.date_of_birth,
        CAST(2025 - year(s.date_of_birth) AS INTEGER) AS age,
        s.legal_id, s.client_create_date, s.ib_register_date, s.eb_register_channel, s.sms, s.verify_method, s.staff_vib,
        s.load_ts AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to, 1 AS current_flag
    FROM hub h JOIN sat s ON h.customer_hk = s.customer_hk
), cur AS (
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
), fin AS (
    WITH raw AS (
        SELECT CASE WHEN FIN_INST_ID IS NULL OR FIN_INST_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(FIN_INST_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS id, CASE WHEN FIN_INST_NAME IS NULL OR FIN_INST_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(FIN_INST_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS name FROM online_txn
    ), g AS (
        SELECT min(id) AS fin_inst_id, min(name) AS fin_inst_name
        FROM raw WHERE id IS NOT NULL GROUP BY upper(id), upper(name)
    )
    SELECT upper(md5(upper(coalesce(substr(fin_inst_id, 1, 255), '^^')))) AS fin_inst_sk, fin_inst_id, fin_inst_name
    FROM g
), customers AS (
    SELECT hubc.customer_hk, dim.customer_id, dim.dim_customer_sk AS customer_sk
    FROM hubc LEFT JOIN dim ON hubc.customer_number = dim.customer_id AND dim.current_flag = 1
), joined AS (
    SELECT s.*, h.txn_id, c.customer_id, c.customer_sk, cur.currency_sk, fin.fin_inst_sk
    FROM sat s
    JOIN hub h ON s.transaction_hk = h.transaction_hk
    LEFT JOIN lnk l ON s.transaction_hk = l.transaction_hk
    LEFT JOIN customers c ON l.customer_hk = c.customer_hk
    LEFT JOIN cur ON cur.currency_sk = upper(md5(upper(coalesce(substr(coalesce(s.currency, 'VND'), 1, 255), '^^'))))
    LEFT JOIN fin ON fin.fin_inst_sk = upper(md5(upper(coalesce(substr(s.fin_inst_id, 1, 255), '^^'))))
)
SELECT upper(md5(upper(coalesce(substr(txn_id, 1, 255), '^^')))) AS fact_txn_sk,
    txn_id, customer_id, customer_sk, CAST(strftime(trans_timestamp, '%Y%m%d') AS INTEGER) AS date_id,
    currency_sk, fin_inst_sk, trans_amount, trans_lv1 AS transaction_category, trans_lv2 AS transaction_subcategory,
    trans_timestamp, hour(trans_timestamp) AS trans_hour, is_amount_suspect, is_lv_mismatch, is_timestamp_null
FROM joined
WHERE trans_amount > 0 OR trans_amount IS NULL
