"""Reference SQL for the dataset-build queries, runnable on DuckDB over the
project's tables registered as views under their own names.  Tests compare
each Spark query with its SQL here; the SQL spells the definitions out as
plainly as possible (global windows, IN lists) rather than efficiently.
"""

# Cohort choice shared by the build queries: tested pairs, typed rows, type
# counts, the six top types, and the cohort's cells and drugs.
COHORT_CTES = r"""
resp AS (SELECT * FROM drug_response WHERE cell IS NOT NULL AND drug IS NOT NULL),
pairs AS (SELECT cell, drug, count(*) AS n_rows FROM resp GROUP BY cell, drug),
typed AS (SELECT t.cell, t.cancer_type, p.drug FROM cancer_types t LEFT JOIN pairs p ON t.cell = p.cell),
type_counts AS (
  SELECT cancer_type, count(*) AS n_pairs, count(DISTINCT cell) AS n_cells,
         count(DISTINCT CASE WHEN drug IS NULL THEN cell END) AS n_untested
  FROM typed WHERE cancer_type IS NOT NULL GROUP BY cancer_type),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, cancer_type) AS INTEGER) AS rank, cancer_type, n_pairs
  FROM type_counts ORDER BY n_pairs DESC, cancer_type LIMIT 6),
cohort_cells AS (SELECT DISTINCT cell FROM typed WHERE cancer_type IN (SELECT cancer_type FROM top)),
cohort_drugs AS (
  SELECT DISTINCT drug FROM typed
  WHERE cancer_type IN (SELECT cancer_type FROM top) AND drug IS NOT NULL
    AND drug IN (SELECT drug FROM drug_allow))
"""

# Kept responses, feature arrays, the wide join, and de-duplication keeping the
# smallest (drug, cell) of each class of rows equal in auc, ge and dd.
FEATURE_CTES = COHORT_CTES + r""",
kept AS (
  SELECT DISTINCT cell, drug, auc FROM resp
  WHERE cell IN (SELECT cell FROM cohort_cells) AND drug IN (SELECT drug FROM cohort_drugs)),
ge_rows AS (SELECT sample AS cell, list_value(*COLUMNS(* EXCLUDE (sample))) AS ge FROM cell_rnaseq),
dd_parsed AS (
  SELECT drug, coalesce(
    CASE WHEN trim(COLUMNS(* EXCLUDE (drug))) IN ('', 'na', 'NA', 'NaN', 'nan') THEN NULL
         WHEN regexp_full_match(trim(COLUMNS(* EXCLUDE (drug))), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(COLUMNS(* EXCLUDE (drug))) AS DOUBLE) END, 0)
  FROM drug_descriptors),
dd_rows AS (SELECT drug, list_value(*COLUMNS(* EXCLUDE (drug))) AS dd FROM dd_parsed),
wide AS (
  SELECT k.cell, k.drug, k.auc, g.ge, d.dd FROM kept k
  LEFT JOIN ge_rows g ON k.cell = g.cell LEFT JOIN dd_rows d ON k.drug = d.drug),
dedup AS (
  SELECT cell, drug, auc, ge, dd, n_merged FROM (
    SELECT *, row_number() OVER (PARTITION BY auc, ge, dd ORDER BY drug, cell) AS rn,
           count(*) OVER (PARTITION BY auc, ge, dd) AS n_merged
    FROM wide) WHERE rn = 1)
"""

# Seeded numbering of the training rows: order by the MD5 of
# "0:rows:cell:drug:auc code" (auc code = whole millionths), then by the row itself.
TRAINING_CTES = FEATURE_CTES + r""",
training AS (
  SELECT cell, drug, auc, ge, dd,
         row_number() OVER (ORDER BY md5(concat_ws(':', '0', 'rows', cell, drug,
             coalesce(CAST(CASE WHEN abs(auc) < 1e12 THEN CAST(floor(auc * 1e6) AS BIGINT) END AS VARCHAR), '\N'))),
           cell, drug, auc NULLS FIRST, dd NULLS FIRST) - 1 AS row_id
  FROM dedup)
"""

DISTINCT_PAIRS = "WITH " + COHORT_CTES + "SELECT cell, drug, n_rows FROM pairs"

PAIRS_PER_TYPE = "WITH " + COHORT_CTES + "SELECT cancer_type, n_pairs, n_cells, n_untested FROM type_counts"

TOP_TYPES = "WITH " + COHORT_CTES + "SELECT rank, cancer_type, n_pairs FROM top"

COHORT_KEYS = "WITH " + COHORT_CTES + r"""
SELECT 'cell' AS kind, cell AS key FROM cohort_cells
UNION ALL SELECT 'drug' AS kind, drug AS key FROM cohort_drugs"""

FILTER_RESPONSES = "WITH " + FEATURE_CTES + "SELECT cell, drug, auc FROM kept"

BINARIZE_TARGET = "WITH " + FEATURE_CTES + r"""
SELECT cell, drug, auc, CAST(CASE WHEN auc < 0.5 THEN 0 ELSE 1 END AS INTEGER) AS response FROM kept"""

ATTACH_FEATURES = "WITH " + FEATURE_CTES + "SELECT cell, drug, auc, ge, dd FROM wide"

DEDUP_KEEP_LABELS = "WITH " + FEATURE_CTES + "SELECT cell, drug, auc, ge, dd, n_merged FROM dedup"

BUILD_TRAINING_TABLE = "WITH " + TRAINING_CTES + "SELECT cell, drug, auc, ge, dd, row_id FROM training"

NUMBER_ROWS = "WITH " + TRAINING_CTES + "SELECT cell, drug, auc, row_id FROM training"

RESPONSES_PER_TYPE = "WITH " + TRAINING_CTES + r""",
counts AS (
  SELECT t.cancer_type, count(*) AS n_responses
  FROM training d JOIN typed t ON d.cell = t.cell AND d.drug = t.drug
  WHERE t.cancer_type IN (SELECT cancer_type FROM top)
  GROUP BY t.cancer_type)
SELECT CAST(row_number() OVER (ORDER BY n_responses DESC, cancer_type) AS INTEGER) AS rank, cancer_type,
       replace(cancer_type, '_', ' ') AS label, n_responses,
       CAST(floor(n_responses / 1000) AS BIGINT)::VARCHAR || 'k' AS count_label
FROM counts"""

COHORT_SUMMARY = "WITH " + TRAINING_CTES + r""",
listed AS (SELECT DISTINCT cancer_type, cell FROM cancer_types WHERE cancer_type IN (SELECT cancer_type FROM top))
SELECT tp.cancer_type,
  (SELECT count(*) FROM listed l WHERE l.cancer_type = tp.cancer_type) AS n_cells,
  (SELECT count(*) FROM listed l WHERE l.cancer_type = tp.cancer_type
     AND l.cell IN (SELECT cell FROM pairs)) AS n_tested,
  (SELECT count(DISTINCT p.drug) FROM pairs p JOIN listed l ON p.cell = l.cell
     WHERE l.cancer_type = tp.cancer_type AND p.drug IN (SELECT drug FROM drug_allow)) AS n_drugs,
  (SELECT count(*) FROM kept k WHERE k.cell IN (SELECT cell FROM listed l WHERE l.cancer_type = tp.cancer_type))
     AS n_kept,
  (SELECT count(*) FROM training t WHERE t.cell IN (SELECT cell FROM listed l WHERE l.cancer_type = tp.cancer_type))
     AS n_final,
  (SELECT count(*) FROM kept k WHERE k.cell IN (SELECT cell FROM listed l WHERE l.cancer_type = tp.cancer_type)
     AND k.cell NOT IN (SELECT sample FROM cell_rnaseq)) AS n_no_expression
FROM top tp"""

ENCODE_GROUPS = "WITH " + TRAINING_CTES + r"""
SELECT cell, CAST(row_number() OVER (ORDER BY cell) - 1 AS INTEGER) AS code, n_rows
FROM (SELECT cell, count(*) AS n_rows FROM training GROUP BY cell)"""

DATASET_NAME = r"""
SELECT data_src, model_name,
  'top_' || regexp_extract(data_src, 'top(\d+)', 1) || '.res_' ||
  CASE WHEN model_name = 'nn_cls0' THEN 'bin' ELSE 'reg' END || '.cf_rnaseq.dd_dragon7.labled.parquet' AS name
FROM (SELECT DISTINCT data_src, model_name FROM runs)"""

# The first fate that applies to each response line, counted per source.
RESPONSE_LINE_FATE = "WITH " + FEATURE_CTES + r""",
fates AS (
  SELECT source, CASE
    WHEN cell IS NULL OR drug IS NULL THEN 'null_key'
    WHEN cell NOT IN (SELECT cell FROM cancer_types WHERE cancer_type IS NOT NULL AND cell IS NOT NULL) THEN 'untyped'
    WHEN cell NOT IN (SELECT cell FROM cohort_cells) THEN 'other_type'
    WHEN drug NOT IN (SELECT drug FROM drug_allow WHERE drug IS NOT NULL) THEN 'not_allowed'
    WHEN EXISTS (SELECT 1 FROM dedup d WHERE d.cell = r.cell AND d.drug = r.drug AND d.auc IS NOT DISTINCT FROM r.auc) THEN 'trained'
    ELSE 'merged' END AS fate
  FROM drug_response r)
SELECT source, fate, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM fates GROUP BY source, fate"""
