-- Customer master with planted faults: a keyed 2% of customers repeated
-- (the repeat with a new 12-digit legal id), and per (customer, copy): 30% of
-- M and F spellings respelled, 20% of readable yyyy-MM-dd birth dates written
-- as dd/MM/yyyy, MM-dd-yyyy, dd-MM-yyyy or yyyyMMdd, 1% of sign-up dates and
-- 0.7% of legal ids cleared.
WITH raw AS (
    SELECT
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER,
        CASE WHEN LEGAL_ID IS NULL OR LEGAL_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(LEGAL_ID, '^\s+|\s+$', '', 'g') END AS LEGAL_ID,
        CASE WHEN CLIENT_SEX IS NULL OR CLIENT_SEX IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CLIENT_SEX, '^\s+|\s+$', '', 'g') END AS CLIENT_SEX,
        CASE WHEN CLIENT_CREATE_DATE IS NULL OR CLIENT_CREATE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CLIENT_CREATE_DATE, '^\s+|\s+$', '', 'g') END AS CLIENT_CREATE_DATE,
        CASE WHEN DATE_OF_BIRTH IS NULL OR DATE_OF_BIRTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(DATE_OF_BIRTH, '^\s+|\s+$', '', 'g') END AS DATE_OF_BIRTH,
        CASE WHEN IB_REGISTER_DATE IS NULL OR IB_REGISTER_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(IB_REGISTER_DATE, '^\s+|\s+$', '', 'g') END AS IB_REGISTER_DATE,
        CASE WHEN EB_REGISTER_CHANNEL IS NULL OR EB_REGISTER_CHANNEL IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(EB_REGISTER_CHANNEL, '^\s+|\s+$', '', 'g') END AS EB_REGISTER_CHANNEL,
        CASE WHEN SMS IS NULL OR SMS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(SMS, '^\s+|\s+$', '', 'g') END AS SMS,
        CASE WHEN VERIFY_METHOD IS NULL OR VERIFY_METHOD IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(VERIFY_METHOD, '^\s+|\s+$', '', 'g') END AS VERIFY_METHOD,
        CASE WHEN STAFF_VIB IS NULL OR STAFF_VIB IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(STAFF_VIB, '^\s+|\s+$', '', 'g') END AS STAFF_VIB
    FROM customer_profile
), copies AS (
    SELECT *, unnest(generate_series(1, CASE WHEN CAST(('0x' || substr(md5('99|duplicate|' || coalesce(CUSTOMER_NUMBER, '')), 1, 8)) AS BIGINT) / 4294967296.0 < 0.02 THEN 2 ELSE 1 END))
        AS copy_no
    FROM raw
), drawn AS (
    SELECT *,
        CAST(('0x' || substr(md5('99|legal_id|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_legal,
        CAST(('0x' || substr(md5('99|legal_id_null|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_legal_null,
        CAST(('0x' || substr(md5('99|sex|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_sex,
        CAST(('0x' || substr(md5('99|sex_pick|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_sex_pick,
        CAST(('0x' || substr(md5('99|dob_shape|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_shape,
        CAST(('0x' || substr(md5('99|dob|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_dob,
        CAST(('0x' || substr(md5('99|ib_null|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CAST(copy_no AS VARCHAR), '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_ib,
        CASE WHEN regexp_matches(substr(DATE_OF_BIRTH, 1, 10), '^\d{4}-\d{2}-\d{2}$')
             THEN CAST(try_strptime(substr(DATE_OF_BIRTH, 1, 10), '%Y-%m-%d') AS DATE) END AS dob
    FROM copies
)
SELECT CUSTOMER_NUMBER,
    CASE WHEN u_legal_null < 0.007 THEN NULL
         WHEN copy_no = 2 THEN lpad(CAST(CAST(floor(u_legal * 1e12) AS DECIMAL(38, 0)) AS VARCHAR), 12, '0')
         ELSE LEGAL_ID END AS LEGAL_ID,
    CASE WHEN u_sex < 0.30 AND upper(CLIENT_SEX) = 'M'
             THEN ['M', 'Male', 'male', '1'][CAST(floor(u_sex_pick * 4) AS INTEGER) + 1]
         WHEN u_sex < 0.30 AND upper(CLIENT_SEX) = 'F'
             THEN ['F', 'Female', 'female', '2'][CAST(floor(u_sex_pick * 4) AS INTEGER) + 1]
         ELSE CLIENT_SEX END AS CLIENT_SEX,
    CLIENT_CREATE_DATE,
    CASE WHEN u_dob < 0.20 AND dob IS NOT NULL
         THEN CASE CAST(floor(u_shape * 4) AS INTEGER)
                  WHEN 0 THEN strftime(dob, '%d/%m/%Y') WHEN 1 THEN strftime(dob, '%m-%d-%Y')
                  WHEN 2 THEN strftime(dob, '%d-%m-%Y') ELSE strftime(dob, '%Y%m%d') END
         ELSE DATE_OF_BIRTH END AS DATE_OF_BIRTH,
    CASE WHEN u_ib < 0.01 THEN NULL ELSE IB_REGISTER_DATE END AS IB_REGISTER_DATE,
    EB_REGISTER_CHANNEL, SMS, VERIFY_METHOD, STAFF_VIB
FROM drawn
