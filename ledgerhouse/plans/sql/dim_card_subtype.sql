-- One row per card subtype named by the card extract (NULL dropped),
-- compared ignoring case, with the hash key of the subtype.
WITH raw AS (
    SELECT CASE WHEN CARD_SUBTYPE IS NULL OR CARD_SUBTYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
                THEN NULL ELSE substr(regexp_replace(CARD_SUBTYPE, '^\s+|\s+$', '', 'g'), 1, 50) END AS s
    FROM card_account
), g AS (
    SELECT min(s) AS card_subtype FROM raw WHERE s IS NOT NULL GROUP BY upper(s)
)
SELECT upper(md5(upper(coalesce(substr(card_subtype, 1, 255), '^^')))) AS card_subtype_sk, card_subtype
FROM g
