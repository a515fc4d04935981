-- Not-null tests on the raw extracts: one row per missing id or customer
-- number, keyed by the row's customer number when the id is missing and by
-- its id when the customer number is.
WITH base_customer AS (
    SELECT
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER
    FROM customer_profile
),
base_deposit AS (
    SELECT
        CASE WHEN ACCOUNT_ID IS NULL OR ACCOUNT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ACCOUNT_ID, '^\s+|\s+$', '', 'g') END AS ACCOUNT_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER
    FROM deposit_account
),
base_card AS (
    SELECT
        CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g') END AS CARD_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER
    FROM card_account
),
base_lending AS (
    SELECT
        CASE WHEN LOAN_ID IS NULL OR LOAN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(LOAN_ID, '^\s+|\s+$', '', 'g') END AS LOAN_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER
    FROM loan_account
),
base_transaction AS (
    SELECT
        CASE WHEN TXN_ID IS NULL OR TXN_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(TXN_ID, '^\s+|\s+$', '', 'g') END AS TXN_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER
    FROM online_txn
),
base_activity AS (
    SELECT
        CASE WHEN EVENT_ID IS NULL OR EVENT_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(EVENT_ID, '^\s+|\s+$', '', 'g') END AS EVENT_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER
    FROM online_activity
)
SELECT 'base_customer' AS table_name, 'CUSTOMER_NUMBER' AS column_name, CUSTOMER_NUMBER AS row_key FROM base_customer WHERE CUSTOMER_NUMBER IS NULL
UNION ALL
SELECT 'base_deposit' AS table_name, 'ACCOUNT_ID' AS column_name, CUSTOMER_NUMBER AS row_key FROM base_deposit WHERE ACCOUNT_ID IS NULL
UNION ALL
SELECT 'base_deposit' AS table_name, 'CUSTOMER_NUMBER' AS column_name, ACCOUNT_ID AS row_key FROM base_deposit WHERE CUSTOMER_NUMBER IS NULL
UNION ALL
SELECT 'base_card' AS table_name, 'CARD_ID' AS column_name, CUSTOMER_NUMBER AS row_key FROM base_card WHERE CARD_ID IS NULL
UNION ALL
SELECT 'base_card' AS table_name, 'CUSTOMER_NUMBER' AS column_name, CARD_ID AS row_key FROM base_card WHERE CUSTOMER_NUMBER IS NULL
UNION ALL
SELECT 'base_lending' AS table_name, 'LOAN_ID' AS column_name, CUSTOMER_NUMBER AS row_key FROM base_lending WHERE LOAN_ID IS NULL
UNION ALL
SELECT 'base_lending' AS table_name, 'CUSTOMER_NUMBER' AS column_name, LOAN_ID AS row_key FROM base_lending WHERE CUSTOMER_NUMBER IS NULL
UNION ALL
SELECT 'base_transaction' AS table_name, 'TXN_ID' AS column_name, CUSTOMER_NUMBER AS row_key FROM base_transaction WHERE TXN_ID IS NULL
UNION ALL
SELECT 'base_transaction' AS table_name, 'CUSTOMER_NUMBER' AS column_name, TXN_ID AS row_key FROM base_transaction WHERE CUSTOMER_NUMBER IS NULL
UNION ALL
SELECT 'base_activity' AS table_name, 'EVENT_ID' AS column_name, CUSTOMER_NUMBER AS row_key FROM base_activity WHERE EVENT_ID IS NULL
UNION ALL
SELECT 'base_activity' AS table_name, 'CUSTOMER_NUMBER' AS column_name, EVENT_ID AS row_key FROM base_activity WHERE CUSTOMER_NUMBER IS NULL
