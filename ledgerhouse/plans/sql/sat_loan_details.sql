-- Loan satellite rows: one per loan record; negative amounts cleared and
-- flagged NEGATIVE (missing ones NULL_SOURCE), disbursements after the
-- business date 2025-06-30 cleared and flagged, and the change hash over
-- type, branch code, amount, disbursement and payoff dates.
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
