-- Planted problems counted per staged table: rows, missing, zero, negative,
-- non-positive and future values, missing and unreadable times, and card
-- rows pointing at CUST_ORPHAN customers.
WITH base_deposit AS (
    WITH raw AS (
        SELECT
            substr(CASE WHEN ACCOUNT_ID IS NULL OR ACCOUNT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(ACCOUNT_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS account_id,
            substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
            substr(CASE WHEN ACCOUNT_TYPE IS NULL OR ACCOUNT_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(ACCOUNT_TYPE, '^\s+|\s+$', '', 'g') END, 1, 20) AS account_type,
            CASE WHEN MONTH IS NULL OR MONTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(MONTH, '^\s+|\s+$', '', 'g') END AS t_snapshot_month,
            CASE WHEN BALANCE IS NULL OR BALANCE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(BALANCE, '^\s+|\s+$', '', 'g') END AS t_balance,
            CASE WHEN OPEN_DATE IS NULL OR OPEN_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(OPEN_DATE, '^\s+|\s+$', '', 'g') END AS t_open_date,
            CASE WHEN CLOSE_DATE IS NULL OR CLOSE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CLOSE_DATE, '^\s+|\s+$', '', 'g') END AS t_close_date
        FROM deposit_account
    )
    SELECT
        account_id,
        customer_number,
        CASE WHEN regexp_matches(t_snapshot_month, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(t_snapshot_month, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(t_snapshot_month, '^\d{8}$') THEN CAST(try_strptime(t_snapshot_month, '%Y%m%d') AS DATE) END AS snapshot_month,
        account_type,
        CASE WHEN regexp_matches(t_balance, '^[+-]?\d+(\.\d+)?$')
                 THEN try_cast(t_balance AS DECIMAL(18, 2)) END AS balance,
        CASE WHEN regexp_matches(t_open_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(t_open_date, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(t_open_date, '^\d{8}$') THEN CAST(try_strptime(t_open_date, '%Y%m%d') AS DATE) END AS open_date,
        CASE WHEN regexp_matches(t_close_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(t_close_date, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(t_close_date, '^\d{8}$') THEN CAST(try_strptime(t_close_date, '%Y%m%d') AS DATE) END AS close_date,
        'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM raw
),
base_lending AS (
    WITH raw AS (
        SELECT
            substr(CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS loan_id,
            substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
            substr(CASE WHEN LOAN_TYPE IS NULL OR LOAN_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(LOAN_TYPE, '^\s+|\s+$', '', 'g') END, 1, 50) AS loan_type,
            substr(CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g') END, 1, 20) AS branch_code,
            substr(CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g') END, 1, 200) AS branch_name,
            CASE WHEN LOAN_AMOUNT IS NULL OR LOAN_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(LOAN_AMOUNT, '^\s+|\s+$', '', 'g') END AS t_loan_amount,
            CASE WHEN DISBURSEMENT_DATE IS NULL OR DISBURSEMENT_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(DISBURSEMENT_DATE, '^\s+|\s+$', '', 'g') END AS t_disbursement_date,
            CASE WHEN PAYOFF_DATE IS NULL OR PAYOFF_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(PAYOFF_DATE, '^\s+|\s+$', '', 'g') END AS t_payoff_date
        FROM loan_account
    )
    SELECT
        loan_id,
        customer_number,
        CASE WHEN regexp_matches(t_loan_amount, '^[+-]?\d+(\.\d+)?$')
                 THEN try_cast(t_loan_amount AS DECIMAL(18, 2)) END AS loan_amount,
        CASE WHEN regexp_matches(t_disbursement_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(t_disbursement_date, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(t_disbursement_date, '^\d{8}$') THEN CAST(try_strptime(t_disbursement_date, '%Y%m%d') AS DATE) END AS disbursement_date,
        CASE WHEN regexp_matches(t_payoff_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(t_payoff_date, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(t_payoff_date, '^\d{8}$') THEN CAST(try_strptime(t_payoff_date, '%Y%m%d') AS DATE) END AS payoff_date,
        loan_type,
        branch_code,
        branch_name,
        'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM raw
),
base_transaction AS (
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
),
base_activity AS (
    WITH raw AS (
        SELECT
            substr(CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS event_id,
            substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
            substr(CASE WHEN ACTIVITY_NAME IS NULL OR ACTIVITY_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(ACTIVITY_NAME, '^\s+|\s+$', '', 'g') END, 1, 100) AS activity_name,
            substr(CASE WHEN ACTIVITY_TIMESTAMP IS NULL OR ACTIVITY_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(ACTIVITY_TIMESTAMP, '^\s+|\s+$', '', 'g') END, 1, 30) AS activity_timestamp
        FROM online_activity
    )
    SELECT
        event_id,
        customer_number,
        activity_name,
        activity_timestamp,
        'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM raw
),
base_card AS (
    WITH raw AS (
        SELECT
            substr(CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g') END, 1, 50) AS card_id,
            substr(CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END, 1, 50) AS customer_number,
            substr(CASE WHEN CARD_TYPE IS NULL OR CARD_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CARD_TYPE, '^\s+|\s+$', '', 'g') END, 1, 20) AS card_type,
            substr(CASE WHEN STATUS IS NULL OR STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(STATUS, '^\s+|\s+$', '', 'g') END, 1, 20) AS status,
            substr(CASE WHEN CARD_SUBTYPE IS NULL OR CARD_SUBTYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(CARD_SUBTYPE, '^\s+|\s+$', '', 'g') END, 1, 50) AS card_subtype,
            substr(CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g') END, 1, 20) AS branch_code,
            substr(CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g') END, 1, 200) AS branch_name,
            CASE WHEN ISSUE_DATE IS NULL OR ISSUE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE regexp_replace(ISSUE_DATE, '^\s+|\s+$', '', 'g') END AS t_issue_date
        FROM card_account
    )
    SELECT
        card_id,
        customer_number,
        card_type,
        CASE WHEN regexp_matches(t_issue_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                 THEN CAST(try_strptime(substr(t_issue_date, 1, 10), '%Y-%m-%d') AS DATE)
             WHEN regexp_matches(t_issue_date, '^\d{8}$') THEN CAST(try_strptime(t_issue_date, '%Y%m%d') AS DATE) END AS issue_date,
        status,
        card_subtype,
        branch_code,
        branch_name,
        'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM raw
)
SELECT 'base_deposit' AS table_name, 'rows' AS measure, count(*) FILTER (WHERE TRUE) AS value FROM base_deposit
UNION ALL
SELECT 'base_deposit' AS table_name, 'balance_null' AS measure, count(*) FILTER (WHERE balance IS NULL) AS value FROM base_deposit
UNION ALL
SELECT 'base_deposit' AS table_name, 'balance_zero' AS measure, count(*) FILTER (WHERE balance = 0) AS value FROM base_deposit
UNION ALL
SELECT 'base_deposit' AS table_name, 'balance_negative' AS measure, count(*) FILTER (WHERE balance < 0) AS value FROM base_deposit
UNION ALL
SELECT 'base_lending' AS table_name, 'rows' AS measure, count(*) FILTER (WHERE TRUE) AS value FROM base_lending
UNION ALL
SELECT 'base_lending' AS table_name, 'loan_amount_null' AS measure, count(*) FILTER (WHERE loan_amount IS NULL) AS value FROM base_lending
UNION ALL
SELECT 'base_lending' AS table_name, 'loan_amount_negative' AS measure, count(*) FILTER (WHERE loan_amount < 0) AS value FROM base_lending
UNION ALL
SELECT 'base_lending' AS table_name, 'disbursement_future' AS measure, count(*) FILTER (WHERE disbursement_date > DATE '2025-06-30') AS value FROM base_lending
UNION ALL
SELECT 'base_transaction' AS table_name, 'rows' AS measure, count(*) FILTER (WHERE TRUE) AS value FROM base_transaction
UNION ALL
SELECT 'base_transaction' AS table_name, 'amount_non_positive' AS measure, count(*) FILTER (WHERE trans_amount <= 0) AS value FROM base_transaction
UNION ALL
SELECT 'base_transaction' AS table_name, 'amount_null' AS measure, count(*) FILTER (WHERE trans_amount IS NULL) AS value FROM base_transaction
UNION ALL
SELECT 'base_transaction' AS table_name, 'timestamp_null' AS measure, count(*) FILTER (WHERE trans_timestamp IS NULL) AS value FROM base_transaction
UNION ALL
SELECT 'base_transaction' AS table_name, 'timestamp_unparseable' AS measure, count(*) FILTER (WHERE trans_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(trans_timestamp, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$') THEN try_cast(trans_timestamp AS TIMESTAMP) END) IS NULL) AS value FROM base_transaction
UNION ALL
SELECT 'base_activity' AS table_name, 'rows' AS measure, count(*) FILTER (WHERE TRUE) AS value FROM base_activity
UNION ALL
SELECT 'base_activity' AS table_name, 'activity_name_null' AS measure, count(*) FILTER (WHERE activity_name IS NULL) AS value FROM base_activity
UNION ALL
SELECT 'base_activity' AS table_name, 'timestamp_null' AS measure, count(*) FILTER (WHERE activity_timestamp IS NULL) AS value FROM base_activity
UNION ALL
SELECT 'base_activity' AS table_name, 'timestamp_unparseable' AS measure, count(*) FILTER (WHERE activity_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(activity_timestamp, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$') THEN try_cast(activity_timestamp AS TIMESTAMP) END) IS NULL) AS value FROM base_activity
UNION ALL
SELECT 'base_card' AS table_name, 'orphan_customer' AS measure, count(*) FILTER (WHERE starts_with(customer_number, 'CUST_ORPHAN')) AS value FROM base_card
