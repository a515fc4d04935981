-- One row per customer number of the customer master, compared ignoring case,
-- with the MD5 hash key of its upper-cased text.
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
