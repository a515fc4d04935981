-- Accepted-values tests on cleansed satellite codes and flags: one row per
-- offending value (compared ignoring case, shown in its smallest spelling)
-- with its occurrences; NULL passes.
WITH sat_customer_details AS (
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
),
sat_account_details AS (
    WITH staged AS (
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
    )
    SELECT upper(md5(upper(coalesce(substr(account_id, 1, 255), '^^')))) AS account_hk,
        upper(md5(
            coalesce(substr(account_type, 1, 255), '^^') || '||' || coalesce(CAST(balance AS VARCHAR), '^^') || '||'
            || coalesce(strftime(open_date, '%Y-%m-%d'), '^^') || '||' || coalesce(strftime(close_date, '%Y-%m-%d'), '^^')
            || '||' || coalesce(strftime(snapshot_month, '%Y-%m-%d'), '^^')
        )) AS hash_diff,
        account_type, balance, open_date, close_date, snapshot_month,
        CASE WHEN balance <= 0 THEN 1 ELSE 0 END AS is_balance_suspect,
        CASE WHEN close_date IS NULL THEN 1 ELSE 0 END AS is_open,
        record_source, load_ts
    FROM staged
),
sat_card_details AS (
    WITH raw AS (
        SELECT
            CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS card_id,
            CASE WHEN CARD_TYPE IS NULL OR CARD_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(CARD_TYPE, '^\s+|\s+$', '', 'g'), 1, 20) END AS card_type,
            CASE WHEN ISSUE_DATE IS NULL OR ISSUE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE regexp_replace(ISSUE_DATE, '^\s+|\s+$', '', 'g') END AS issue_text,
            CASE WHEN STATUS IS NULL OR STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(STATUS, '^\s+|\s+$', '', 'g'), 1, 20) END AS status_text,
            CASE WHEN CARD_SUBTYPE IS NULL OR CARD_SUBTYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(CARD_SUBTYPE, '^\s+|\s+$', '', 'g'), 1, 50) END AS card_subtype,
            CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS branch_code,
            CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS branch_name
        FROM card_account
    ), clean AS (
        SELECT card_id, card_type, card_subtype, branch_code, branch_name, upper(status_text) AS status,
            CASE WHEN regexp_matches(issue_text, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                     THEN CAST(try_strptime(substr(issue_text, 1, 10), '%Y-%m-%d') AS DATE)
                 WHEN regexp_matches(issue_text, '^\d{8}$')
                     THEN CAST(try_strptime(issue_text, '%Y%m%d') AS DATE) END AS issue_date
        FROM raw
    )
    SELECT upper(md5(upper(coalesce(substr(card_id, 1, 255), '^^')))) AS card_hk,
        upper(md5(
            coalesce(substr(card_type, 1, 255), '^^') || '||' || coalesce(substr(card_subtype, 1, 255), '^^') || '||'
            || coalesce(substr(branch_code, 1, 255), '^^') || '||' || coalesce(strftime(issue_date, '%Y-%m-%d'), '^^')
            || '||' || coalesce(substr(status, 1, 255), '^^')
        )) AS hash_diff,
        card_type, card_subtype, branch_code, branch_name, issue_date, status,
        'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM clean
),
sat_loan_details AS (
    WITH raw AS (
        SELECT
            CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS loan_id,
            CASE WHEN LOAN_AMOUNT IS NULL OR LOAN_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE regexp_replace(LOAN_AMOUNT, '^\s+|\s+$', '', 'g') END AS amount_text,
            CASE WHEN DISBURSEMENT_DATE IS NULL OR DISBURSEMENT_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE regexp_replace(DISBURSEMENT_DATE, '^\s+|\s+$', '', 'g') END AS disb_text,
            CASE WHEN PAYOFF_DATE IS NULL OR PAYOFF_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE regexp_replace(PAYOFF_DATE, '^\s+|\s+$', '', 'g') END AS payoff_text,
            CASE WHEN LOAN_TYPE IS NULL OR LOAN_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(LOAN_TYPE, '^\s+|\s+$', '', 'g'), 1, 50) END AS loan_type,
            CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS branch_code,
            CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS branch_name
        FROM loan_account
    ), typed AS (
        SELECT loan_id, loan_type, branch_code, branch_name,
            CASE WHEN regexp_matches(amount_text, '^[+-]?\d+(\.\d+)?$') THEN try_cast(amount_text AS DECIMAL(18, 2)) END
                AS amount,
            CASE WHEN regexp_matches(disb_text, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                     THEN CAST(try_strptime(substr(disb_text, 1, 10), '%Y-%m-%d') AS DATE)
                 WHEN regexp_matches(disb_text, '^\d{8}$') THEN CAST(try_strptime(disb_text, '%Y%m%d') AS DATE) END AS disb,
            CASE WHEN regexp_matches(payoff_text, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                     THEN CAST(try_strptime(substr(payoff_text, 1, 10), '%Y-%m-%d') AS DATE)
                 WHEN regexp_matches(payoff_text, '^\d{8}$') THEN CAST(try_strptime(payoff_text, '%Y%m%d') AS DATE) END AS payoff_date
        FROM raw
    ), clean AS (
        SELECT loan_id, loan_type, branch_code, branch_name, payoff_date,
            CASE WHEN amount < 0 THEN NULL ELSE amount END AS loan_amount,
            CASE WHEN amount IS NULL THEN 'NULL_SOURCE' WHEN amount < 0 THEN 'NEGATIVE' ELSE 'VALID' END
                AS loan_amount_flag,
            CASE WHEN disb > DATE '2025-06-30' THEN NULL ELSE disb END AS disbursement_date,
            CASE WHEN disb > DATE '2025-06-30' THEN 1 ELSE 0 END AS is_disbursement_date_suspect
        FROM typed
    )
    SELECT upper(md5(upper(coalesce(substr(loan_id, 1, 255), '^^')))) AS loan_hk,
        upper(md5(
            coalesce(substr(loan_type, 1, 255), '^^') || '||' || coalesce(substr(branch_code, 1, 255), '^^') || '||'
            || coalesce(CAST(loan_amount AS VARCHAR), '^^') || '||'
            || coalesce(strftime(disbursement_date, '%Y-%m-%d'), '^^') || '||'
            || coalesce(strftime(payoff_date, '%Y-%m-%d'), '^^')
        )) AS hash_diff,
        loan_type, branch_code, branch_name, loan_amount, loan_amount_flag, disbursement_date,
        is_disbursement_date_suspect, payoff_date,
        'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM clean
),
sat_transaction_details AS (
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
),
sat_activity_details AS (
    WITH raw AS (
        SELECT
            CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS event_id,
            CASE WHEN ACTIVITY_NAME IS NULL OR ACTIVITY_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(ACTIVITY_NAME, '^\s+|\s+$', '', 'g'), 1, 100) END AS activity_name,
            CASE WHEN ACTIVITY_TIMESTAMP IS NULL OR ACTIVITY_TIMESTAMP IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(ACTIVITY_TIMESTAMP, '^\s+|\s+$', '', 'g'), 1, 30) END AS ts_text
        FROM online_activity
    ), clean AS (
        SELECT event_id, activity_name, ts_text,
            CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,7})?)?)?$')
                 THEN try_cast(ts_text AS TIMESTAMP) END AS ts
        FROM raw
    )
    SELECT upper(md5(upper(coalesce(substr(event_id, 1, 255), '^^')))) AS activity_hk,
        upper(md5(
            coalesce(substr(activity_name, 1, 255), '^^') || '||'
            || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '0', '^^')
        )) AS hash_diff,
        activity_name, ts AS activity_timestamp,
        CASE WHEN activity_name IS NULL THEN 1 ELSE 0 END AS is_activity_name_null,
        CASE WHEN ts_text IS NULL THEN 1 ELSE 0 END AS is_timestamp_null,
        CASE WHEN ts_text IS NOT NULL AND ts IS NULL THEN 1 ELSE 0 END AS is_timestamp_unparseable,
        'ONLINEBANKING' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM clean
)
SELECT 'sat_customer_details' AS table_name, 'client_sex' AS column_name, min(CAST(client_sex AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_customer_details WHERE client_sex IS NOT NULL AND upper(CAST(client_sex AS VARCHAR)) NOT IN ('M', 'F', 'U')
    GROUP BY upper(CAST(client_sex AS VARCHAR))
UNION ALL
SELECT 'sat_account_details' AS table_name, 'account_type' AS column_name, min(CAST(account_type AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_account_details WHERE account_type IS NOT NULL AND upper(CAST(account_type AS VARCHAR)) NOT IN ('CURRENT', 'TERM_DEPOSIT')
    GROUP BY upper(CAST(account_type AS VARCHAR))
UNION ALL
SELECT 'sat_card_details' AS table_name, 'status' AS column_name, min(CAST(status AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_card_details WHERE status IS NOT NULL AND upper(CAST(status AS VARCHAR)) NOT IN ('ACTIVE', 'EXPIRED', 'BLOCKED')
    GROUP BY upper(CAST(status AS VARCHAR))
UNION ALL
SELECT 'sat_loan_details' AS table_name, 'loan_type' AS column_name, min(CAST(loan_type AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_loan_details WHERE loan_type IS NOT NULL AND upper(CAST(loan_type AS VARCHAR)) NOT IN ('MORTGAGE', 'BUSINESS', 'PERSONAL', 'AUTO')
    GROUP BY upper(CAST(loan_type AS VARCHAR))
UNION ALL
SELECT 'sat_loan_details' AS table_name, 'loan_amount_flag' AS column_name, min(CAST(loan_amount_flag AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_loan_details WHERE loan_amount_flag IS NOT NULL AND upper(CAST(loan_amount_flag AS VARCHAR)) NOT IN ('VALID', 'NULL_SOURCE', 'NEGATIVE')
    GROUP BY upper(CAST(loan_amount_flag AS VARCHAR))
UNION ALL
SELECT 'sat_transaction_details' AS table_name, 'is_amount_suspect' AS column_name, min(CAST(is_amount_suspect AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_transaction_details WHERE is_amount_suspect IS NOT NULL AND upper(CAST(is_amount_suspect AS VARCHAR)) NOT IN ('0', '1')
    GROUP BY upper(CAST(is_amount_suspect AS VARCHAR))
UNION ALL
SELECT 'sat_transaction_details' AS table_name, 'is_lv_mismatch' AS column_name, min(CAST(is_lv_mismatch AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_transaction_details WHERE is_lv_mismatch IS NOT NULL AND upper(CAST(is_lv_mismatch AS VARCHAR)) NOT IN ('0', '1')
    GROUP BY upper(CAST(is_lv_mismatch AS VARCHAR))
UNION ALL
SELECT 'sat_activity_details' AS table_name, 'is_activity_name_null' AS column_name, min(CAST(is_activity_name_null AS VARCHAR)) AS value, count(*) AS occurrences
    FROM sat_activity_details WHERE is_activity_name_null IS NOT NULL AND upper(CAST(is_activity_name_null AS VARCHAR)) NOT IN ('0', '1')
    GROUP BY upper(CAST(is_activity_name_null AS VARCHAR))
