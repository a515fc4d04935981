-- Staging view of the customer master: every column trimmed with NA tokens as NULL, text cut
-- to its declared width, dates read from yyyy-MM-dd (optionally with a time) or yyyyMMdd,
-- amounts from signed decimal text, plus the record source and load time.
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
