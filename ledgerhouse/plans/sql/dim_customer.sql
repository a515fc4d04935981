-- Type 2 customer dimension over one load: each customer of the hub joined to
-- its satellite version, keyed by the hash of (customer number, load time),
-- age as the difference of calendar years to the business date 2025-06-30,
-- valid from the load time to 9999-12-31 and current.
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
