-- One row per card id of the card extract, compared ignoring case (a few ids
-- arrive lower-cased), with the MD5 hash key of its upper-cased text.
WITH raw AS (
    SELECT CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
                '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE substr(regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS k
    FROM card_account
), g AS (
    SELECT min(k) AS card_id FROM raw GROUP BY upper(k)
)
SELECT upper(md5(upper(coalesce(substr(card_id, 1, 255), '^^')))) AS card_hk,
    card_id, 'PRODUCTS' AS record_source, TIMESTAMP '2025-01-01 00:00:00' AS load_ts
FROM g
