-- Card records with planted faults, each draw keyed by the whole row: 0.5%
-- BLOCKED and 2% EXPIRED status, a quarter respelled in upper, title
-- or lower case, and 0.5% pointed at an unknown customer
-- CUST_ORPHAN_<90000..99998>.
WITH raw AS (
    SELECT
        CASE WHEN CARD_ID IS NULL OR CARD_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_ID, '^\s+|\s+$', '', 'g') END AS CARD_ID,
        CASE WHEN CUSTOMER_NUMBER IS NULL OR CUSTOMER_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CUSTOMER_NUMBER, '^\s+|\s+$', '', 'g') END AS CUSTOMER_NUMBER,
        CASE WHEN CARD_TYPE IS NULL OR CARD_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_TYPE, '^\s+|\s+$', '', 'g') END AS CARD_TYPE,
        CASE WHEN ISSUE_DATE IS NULL OR ISSUE_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(ISSUE_DATE, '^\s+|\s+$', '', 'g') END AS ISSUE_DATE,
        CASE WHEN STATUS IS NULL OR STATUS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(STATUS, '^\s+|\s+$', '', 'g') END AS STATUS,
        CASE WHEN CARD_SUBTYPE IS NULL OR CARD_SUBTYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(CARD_SUBTYPE, '^\s+|\s+$', '', 'g') END AS CARD_SUBTYPE,
        CASE WHEN BRANCH_CODE IS NULL OR BRANCH_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BRANCH_CODE, '^\s+|\s+$', '', 'g') END AS BRANCH_CODE,
        CASE WHEN BRANCH_NAME IS NULL OR BRANCH_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None')
             THEN NULL ELSE regexp_replace(BRANCH_NAME, '^\s+|\s+$', '', 'g') END AS BRANCH_NAME
    FROM card_account
), drawn AS (
    SELECT *,
        CAST(('0x' || substr(md5('99|status|' || coalesce(CARD_ID, '') || '|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CARD_TYPE, '') || '|' || coalesce(ISSUE_DATE, '') || '|' || coalesce(STATUS, '') || '|' || coalesce(CARD_SUBTYPE, '') || '|' || coalesce(BRANCH_CODE, '') || '|' || coalesce(BRANCH_NAME, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_status,
        CAST(('0x' || substr(md5('99|status_case|' || coalesce(CARD_ID, '') || '|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CARD_TYPE, '') || '|' || coalesce(ISSUE_DATE, '') || '|' || coalesce(STATUS, '') || '|' || coalesce(CARD_SUBTYPE, '') || '|' || coalesce(BRANCH_CODE, '') || '|' || coalesce(BRANCH_NAME, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_case,
        CAST(('0x' || substr(md5('99|status_pick|' || coalesce(CARD_ID, '') || '|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CARD_TYPE, '') || '|' || coalesce(ISSUE_DATE, '') || '|' || coalesce(STATUS, '') || '|' || coalesce(CARD_SUBTYPE, '') || '|' || coalesce(BRANCH_CODE, '') || '|' || coalesce(BRANCH_NAME, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_pick,
        CAST(('0x' || substr(md5('99|orphan|' || coalesce(CARD_ID, '') || '|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CARD_TYPE, '') || '|' || coalesce(ISSUE_DATE, '') || '|' || coalesce(STATUS, '') || '|' || coalesce(CARD_SUBTYPE, '') || '|' || coalesce(BRANCH_CODE, '') || '|' || coalesce(BRANCH_NAME, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_orphan,
        CAST(('0x' || substr(md5('99|orphan_no|' || coalesce(CARD_ID, '') || '|' || coalesce(CUSTOMER_NUMBER, '') || '|' || coalesce(CARD_TYPE, '') || '|' || coalesce(ISSUE_DATE, '') || '|' || coalesce(STATUS, '') || '|' || coalesce(CARD_SUBTYPE, '') || '|' || coalesce(BRANCH_CODE, '') || '|' || coalesce(BRANCH_NAME, '')), 1, 8)) AS BIGINT) / 4294967296.0 AS u_orphan_no
    FROM raw
), status AS (
    SELECT *, CASE WHEN u_status < 0.005 THEN 'BLOCKED' WHEN u_status < 0.025 THEN 'EXPIRED' ELSE STATUS END AS s1
    FROM drawn
)
SELECT CARD_ID,
    CASE WHEN u_orphan < 0.005 THEN 'CUST_ORPHAN_' || CAST(90000 + CAST(floor(u_orphan_no * 9999) AS BIGINT) AS VARCHAR)
         ELSE CUSTOMER_NUMBER END AS CUSTOMER_NUMBER,
    CARD_TYPE, ISSUE_DATE,
    CASE WHEN u_case < 0.25 AND upper(s1) IN ('ACTIVE', 'BLOCKED', 'EXPIRED')
         THEN [upper(s1), upper(left(s1, 1)) || lower(substr(s1, 2)), lower(s1)][CAST(floor(u_pick * 3) AS INTEGER) + 1] ELSE s1 END AS STATUS,
    CARD_SUBTYPE, BRANCH_CODE, BRANCH_NAME
FROM status
