-- Frequency of each exact value (NULL included) of the code columns of the raw
-- extracts, after NA tokens become NULL and white space is trimmed.
WITH cols AS (
    SELECT 'base_customer' AS table_name, 'CLIENT_SEX' AS column_name, CLIENT_SEX AS v FROM customer_profile
    UNION ALL SELECT 'base_deposit', 'ACCOUNT_TYPE', ACCOUNT_TYPE FROM deposit_account
    UNION ALL SELECT 'base_card', 'CARD_TYPE', CARD_TYPE FROM card_account
    UNION ALL SELECT 'base_card', 'STATUS', STATUS FROM card_account
    UNION ALL SELECT 'base_card', 'CARD_SUBTYPE', CARD_SUBTYPE FROM card_account
    UNION ALL SELECT 'base_lending', 'LOAN_TYPE', LOAN_TYPE FROM loan_account
    UNION ALL SELECT 'base_transaction', 'TRANS_LV1', TRANS_LV1 FROM online_txn
    UNION ALL SELECT 'base_transaction', 'TRANS_LV2', TRANS_LV2 FROM online_txn
    UNION ALL SELECT 'base_transaction', 'CURRENCY', CURRENCY FROM online_txn
    UNION ALL SELECT 'base_activity', 'ACTIVITY_NAME', ACTIVITY_NAME FROM online_activity
), raw AS (
    SELECT table_name, column_name,
        CASE WHEN v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
             '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(v, '^\s+|\s+$', '', 'g') END AS value
    FROM cols
)
SELECT table_name, column_name, value, count(*) AS rows FROM raw GROUP BY table_name, column_name, value
