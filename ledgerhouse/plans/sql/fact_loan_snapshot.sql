-- Loan snapshot fact: the newest satellite version of each loan (then the
-- smallest change hash, then the branch name), dropped when that version's
-- amount was negative, with its hub row, the customer's current dimension row
-- through the loan link, the branch key, and payoff durations to the business
-- date 2025-06-30.
WITH sat AS (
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
), hub AS (
    WITH raw AS (
        SELECT CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                    THEN NULL ELSE substr(regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
        FROM loan_account
    ), g AS (
        SELECT min(k) AS loan_id FROM raw GROUP BY upper(k)
    )
    SELECT upper(md5(upper(coalesce(substr(loan_id, 1, 255), '^^')))) AS loan_hk,
        loan_id, 'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
    FROM g
), lnk AS (
    WITH raw AS (
        SELECT
            CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50) END AS c,
            CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                 THEN NULL ELSE substr(regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS e
        FROM loan_account
    ), g AS (
        SELECT min(c) AS c, min(e) AS e FROM raw GROUP BY upper(c), upper(e)
    )
    SELECT upper(md5(upper(coalesce(substr(c, 1, 255), '^^') || '||' || coalesce(substr(e, 1, 255), '^^'))))
            AS lnk_customer_loan_hk,
        upper(md5(upper(coalesce(substr(c, 1, 255), '^^')))) AS customer_hk,
        upper(md5(upper(coalesce(substr(e, 1, 255), '^^')))) AS loan_hk,
        'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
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
), branch AS (
    WITH raw AS (
        SELECT CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS code, CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS name FROM card_account
        UNION ALL
        SELECT CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g'), 1, 20) END AS code, CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS name FROM loan_account
    ), g AS (
        SELECT min(code) AS branch_code, min(name) AS branch_name
        FROM raw WHERE code IS NOT NULL GROUP BY upper(code), upper(name)
    )
    SELECT upper(md5(upper(coalesce(substr(branch_code, 1, 255), '^^')))) AS branch_sk, branch_code, branch_name
    FROM g
), customers AS (
    SELECT hubc.customer_hk, dim.customer_id, dim.dim_customer_sk AS customer_sk
    FROM hubc LEFT JOIN dim ON hubc.customer_number = dim.customer_id AND dim.current_flag = 1
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loan_hk ORDER BY load_ts DESC, hash_diff ASC, branch_name ASC NULLS FIRST) AS rn
        FROM sat
    ) WHERE rn = 1 AND loan_amount_flag <> 'NEGATIVE'
), joined AS (
    SELECT s.*, h.loan_id, c.customer_id, c.customer_sk, b.branch_sk
    FROM latest s
    JOIN hub h ON s.loan_hk = h.loan_hk
    LEFT JOIN lnk l ON s.loan_hk = l.loan_hk
    LEFT JOIN customers c ON l.customer_hk = c.customer_hk
    LEFT JOIN branch b ON b.branch_sk = upper(md5(upper(coalesce(substr(s.branch_code, 1, 255), '^^'))))
)
SELECT upper(md5(upper(coalesce(substr(loan_id, 1, 255), '^^')))) AS fact_loan_sk,
    loan_id, customer_id, customer_sk, branch_sk, loan_type, loan_amount, loan_amount_flag, disbursement_date,
    is_disbursement_date_suspect, payoff_date,
    CASE WHEN payoff_date IS NULL THEN 1 ELSE 0 END AS is_outstanding,
    CASE WHEN payoff_date IS NOT NULL THEN payoff_date - disbursement_date END AS days_to_payoff,
    CASE WHEN payoff_date IS NULL THEN DATE '2025-06-30' - disbursement_date END AS days_outstanding
FROM joined
