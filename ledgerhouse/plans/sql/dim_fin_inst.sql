-- One row per (bank id, bank name) spelling pair named by the transactions,
-- both compared ignoring case, NULL ids dropped, keyed by the hash of the id.
WITH raw AS (
    SELECT CASE WHEN FIN_INST_ID IS NULL OR FIN_INST_ID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(FIN_INST_ID, '^\s+|\s+$', '', 'g'), 1, 50) END AS id, CASE WHEN FIN_INST_NAME IS NULL OR FIN_INST_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None') THEN NULL ELSE substr(regexp_replace(FIN_INST_NAME, '^\s+|\s+$', '', 'g'), 1, 200) END AS name FROM online_txn
), g AS (
    SELECT min(id) AS fin_inst_id, min(name) AS fin_inst_name
    FROM raw WHERE id IS NOT NULL GROUP BY upper(id), upper(name)
)
SELECT upper(md5(upper(coalesce(substr(fin_inst_id, 1, 255), '^^')))) AS fin_inst_sk, fin_inst_id, fin_inst_name
FROM g
