-- Loan records with planted faults keyed by loan id (every repeat of a loan
-- carries the same one): 1% amounts cleared, 0.5% amounts negated, and 0.5%
-- disbursements moved 366 to 729 days after the business date 2025-06-30.
WITH raw AS (
    SELECT
        CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g') END AS LOAN_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER,
        CASE WHEN LOAN_AMOUNT IS NULL OR LOAN_AMOUNT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(LOAN_AMOUNT, '^\s+|\s+$', '', 'g') END AS LOAN_AMOUNT,
        CASE WHEN DISBURSEMENT_DATE IS NULL OR DISBURSEMENT_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(DISBURSEMENT_DATE, '^\s+|\s+$', '', 'g') END AS DISBURSEMENT_DATE,
        CASE WHEN PAYOFF_DATE IS NULL OR PAYOFF_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(PAYOFF_DATE, '^\s+|\s+$', '', 'g') END AS PAYOFF_DATE,
        CASE WHEN LOAN_TYPE IS NULL OR LOAN_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(LOAN_TYPE, '^\s+|\s+$', '', 'g') END AS LOAN_TYPE,
        CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g') END AS BRANCH_CODE,
        CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g') END AS BRANCH_NAME
    FROM loan_account
), drawn AS (
    SELECT *,
        CASE WHEN CAST(('0x' || substr(md5('99|amount_null|' || coalesce(LOAN_ID, '')), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01 THEN NULL ELSE LOAN_AMOUNT END AS a1,
        CAST(('0x' || substr(md5('99|amount_sign|' || coalesce(LOAN_ID, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_sign,
        CAST(('0x' || substr(md5('99|future_days|' || coalesce(LOAN_ID, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_days,
        CAST(('0x' || substr(md5('99|future|' || coalesce(LOAN_ID, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_future
    FROM raw
)
SELECT LOAN_ID, CUSTOMER_NUMBER,
    CASE WHEN u_sign < 0.005
         THEN CASE WHEN starts_with(a1, '-') THEN substr(a1, 2, 1000) ELSE '-' || a1 END
         ELSE a1 END AS LOAN_AMOUNT,
    CASE WHEN u_future < 0.005
         THEN strftime(DATE '2025-06-30' + CAST(366 + floor(u_days * 364) AS INTEGER), '%Y-%m-%d')
         ELSE DISBURSEMENT_DATE END AS DISBURSEMENT_DATE,
    PAYOFF_DATE, LOAN_TYPE, BRANCH_CODE, BRANCH_NAME
FROM drawn
