-- Rows, distinct entities and distinct customers of each product and event
-- table whose customer number (case ignored) is not in the customer master.
WITH known AS (
    SELECT DISTINCT upper(substr(regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g'), 1, 50)) AS cu
    FROM customer_profile
    WHERE CUSTOMER_NUMBER IS NOT NULL AND CUSTOMER_NUMBER NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
          '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null',
          'None')
), rows_ AS (
    SELECT 'base_deposit' AS table_name, CUSTOMER_NUMBER AS c, ACCOUNT_ID AS e FROM deposit_account
    UNION ALL SELECT 'base_card', CUSTOMER_NUMBER, CARD_ID FROM card_account
    UNION ALL SELECT 'base_lending', CUSTOMER_NUMBER, LOAN_ID FROM loan_account
    UNION ALL SELECT 'base_transaction', CUSTOMER_NUMBER, TXN_ID FROM online_txn
    UNION ALL SELECT 'base_activity', CUSTOMER_NUMBER, EVENT_ID FROM online_activity
), clean AS (
    SELECT table_name,
        CASE WHEN c IS NULL OR c IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
             '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE upper(substr(regexp_replace(c, '^\s+|\s+$', '', 'g'), 1, 50)) END AS cu,
        CASE WHEN e IS NULL OR e IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
             '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE upper(substr(regexp_replace(e, '^\s+|\s+$', '', 'g'), 1, 50)) END AS eu
    FROM rows_
), tables AS (
    SELECT * FROM (VALUES ('base_deposit'), ('base_card'), ('base_lending'), ('base_transaction'), ('base_activity'))
        t(table_name)
)
SELECT t.table_name, count(o.table_name) AS orphan_rows, count(DISTINCT o.eu) AS orphan_entities,
    count(DISTINCT o.cu) AS orphan_customers
FROM tables t
LEFT JOIN (SELECT * FROM clean WHERE cu IS NULL OR cu NOT IN (SELECT cu FROM known)) o
    ON o.table_name = t.table_name
GROUP BY t.table_name
