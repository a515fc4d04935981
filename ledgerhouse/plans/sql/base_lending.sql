-- Staging view of loan records: every column trimmed with NA tokens as NULL, text cut
-- to its declared width, dates read from yyyy-MM-dd (optionally with a time) or yyyyMMdd,
-- amounts from signed decimal text, plus the record source and load time.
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
