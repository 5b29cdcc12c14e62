"""Reference SQL for the profiling, cleaning, export and scaler queries,
runnable on DuckDB over the project's tables registered as views under their
own names.  The sketch-based queries have no SQL; tests check their error
bounds against exact counts instead."""

from pairlab.plans.reference_sql_build import COHORT_CTES, TRAINING_CTES

# The ten dose-response measures and the columns of a response line.
MEASURES = ["auc", "ic50", "ec50", "ec50se", "r2fit", "einf", "hs", "aac1", "auc1", "dss1"]
RESPONSE_COLUMNS = ["source", "cell", "drug", "study", *MEASURES, "screened_at", "loaded_at"]

CLEAN_RESPONSE = r"""
clean AS (SELECT DISTINCT * FROM drug_response WHERE cell IS NOT NULL AND drug IS NOT NULL AND auc IS NOT NULL)
"""

REPLICATE_VARIABILITY = "WITH " + CLEAN_RESPONSE + r"""
SELECT cell, drug, count(*) AS n_reps, count(DISTINCT source) AS n_sources, avg(auc) AS mean_auc,
       min(auc) AS min_auc, max(auc) AS max_auc, stddev_samp(auc) AS sd_auc
FROM clean GROUP BY cell, drug HAVING count(*) >= 2"""

SOURCE_AGREEMENT = "WITH " + CLEAN_RESPONSE + r""",
listed AS (SELECT DISTINCT cell, cancer_type FROM cancer_types WHERE cancer_type IS NOT NULL),
m AS (SELECT source, cancer_type, drug, avg(auc) AS m FROM clean JOIN listed USING (cell)
      GROUP BY source, cancer_type, drug),
j AS (
  SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_pairs, avg(abs(a.m - b.m)) AS mean_abs_diff,
         corr(a.m, b.m) AS c
  FROM m a JOIN m b ON a.cancer_type = b.cancer_type AND a.drug = b.drug AND a.source < b.source
  GROUP BY a.source, b.source)
SELECT source_a, source_b, n_pairs, mean_abs_diff,
       CASE WHEN n_pairs >= 2 AND NOT isnan(c) THEN c END AS corr FROM j"""

FEATURE_MISSINGNESS = r"""
WITH ge AS (SELECT sample, unnest(names) AS feature, unnest(vals) AS v FROM (SELECT sample, list_value(*COLUMNS(* EXCLUDE (sample))) AS vals FROM cell_rnaseq), (SELECT list(column_name ORDER BY ordinal_position) AS names FROM information_schema.columns WHERE table_name = 'cell_rnaseq' AND column_name <> 'sample')),
dd AS (SELECT drug, unnest(names) AS feature, unnest(vals) AS v FROM (SELECT drug, list_value(*COLUMNS(* EXCLUDE (drug))) AS vals FROM drug_descriptors), (SELECT list(column_name ORDER BY ordinal_position) AS names FROM information_schema.columns WHERE table_name = 'drug_descriptors' AND column_name <> 'drug')),
ddk AS (
  SELECT feature, CASE WHEN v IS NULL OR trim(v) IN ('', 'na', 'NA', 'NaN', 'nan') THEN 'missing'
    WHEN regexp_full_match(trim(v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'ok'
    ELSE 'bad' END AS status FROM dd)
SELECT 'cell_rnaseq' AS table_name, feature, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       0 AS n_bad, count(*) FILTER (WHERE v IS NULL) / count(*) AS share
FROM ge GROUP BY feature
UNION ALL
SELECT 'drug_descriptors', feature, count(*), count(*) FILTER (WHERE status = 'missing'),
       count(*) FILTER (WHERE status = 'bad'), count(*) FILTER (WHERE status = 'missing') / count(*)
FROM ddk GROUP BY feature"""

DRUG_COVERAGE = "WITH " + COHORT_CTES + r"""
SELECT d.drug, count(*) AS n_rows, count(DISTINCT d.cell) AS n_cells,
  (SELECT count(DISTINCT t.cancer_type) FROM cancer_types t WHERE t.cancer_type IS NOT NULL
     AND t.cell IN (SELECT cell FROM drug_response r WHERE r.drug = d.drug)) AS n_types,
  d.drug IN (SELECT drug FROM drug_allow) AS allowed,
  d.drug IN (SELECT drug FROM cohort_drugs) AS in_cohort
FROM drug_response d WHERE d.drug IS NOT NULL GROUP BY d.drug"""

RESPONSE_MATRIX_DENSITY = "WITH " + COHORT_CTES + r""",
listed AS (SELECT DISTINCT cancer_type, cell FROM cancer_types WHERE cancer_type IN (SELECT cancer_type FROM top)),
nd AS (SELECT count(*) AS n_drugs FROM cohort_drugs),
per AS (
  SELECT tp.cancer_type, (SELECT count(*) FROM listed l WHERE l.cancer_type = tp.cancer_type) AS n_cells,
         (SELECT count(*) FROM pairs p WHERE p.drug IN (SELECT drug FROM cohort_drugs)
            AND p.cell IN (SELECT cell FROM listed l WHERE l.cancer_type = tp.cancer_type)) AS n_pairs
  FROM top tp)
SELECT cancer_type, n_cells, n_drugs, n_pairs,
       CASE WHEN n_cells > 0 AND n_drugs > 0 THEN n_pairs / (n_cells * n_drugs) END AS density
FROM per, nd"""

MEASURE_CORRELATION = "WITH d AS (SELECT DISTINCT * FROM drug_response),\nc AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT source, '{m}' AS measure, count(*) AS n, corr(auc, {m}) AS c FROM d\n"
    f"  WHERE auc IS NOT NULL AND NOT isnan(auc) AND {m} IS NOT NULL AND NOT isnan({m}) GROUP BY source"
    for m in MEASURES if m != "auc") + r""")
SELECT source, measure, n, CASE WHEN n >= 2 AND NOT isnan(c) THEN c END AS corr FROM c"""

GENE_DRUG_ASSOCIATIONS = r"""
WITH r AS (SELECT cell, drug, avg(auc) AS auc FROM (SELECT DISTINCT * FROM drug_response)
           WHERE auc IS NOT NULL AND NOT isnan(auc) AND drug IS NOT NULL GROUP BY cell, drug),
g AS (UNPIVOT (SELECT DISTINCT * FROM cell_rnaseq) ON COLUMNS(* EXCLUDE sample) INTO NAME gene VALUE value),
p AS (SELECT drug, gene, auc, value FROM r JOIN g ON r.cell = g.sample WHERE NOT isnan(value))
SELECT drug, gene, count(*) AS n_cells,
       CASE WHEN count(*) >= 2 AND max(auc) - min(auc) > 1e-12 AND max(value) - min(value) > 1e-12 * max(abs(value))
            THEN corr(value, auc) END AS corr
FROM p GROUP BY drug, gene"""

REPAIR_RESPONSE_KEYS = r"""
WITH known AS (SELECT 'cell' AS kind, cell AS key FROM cancer_types UNION SELECT 'cell', sample FROM cell_rnaseq
               UNION SELECT 'drug', drug FROM drug_allow UNION SELECT 'drug', drug FROM drug_descriptors),
used AS (SELECT 'cell' AS kind, cell AS key FROM drug_response UNION ALL SELECT 'drug', drug FROM drug_response),
odd AS (SELECT kind, key, count(*) AS n_rows FROM used u WHERE key IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = u.kind AND k.key = u.key) GROUP BY kind, key),
plain AS (SELECT kind, key, translate(trim(key, chr(32) || chr(9) || chr(13) || chr(10)),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS p
          FROM (SELECT kind, key FROM known UNION SELECT kind, key FROM odd))
SELECT o.kind, o.key, any_value(o.n_rows) AS n_rows, count(k.key) AS n_matches,
       CASE WHEN count(k.key) = 1 THEN min(k.key) END AS repaired
FROM odd o JOIN plain q ON q.kind = o.kind AND q.key = o.key
LEFT JOIN (SELECT plain.* FROM plain JOIN known USING (kind, key)) k ON k.kind = o.kind AND k.p = q.p
GROUP BY o.kind, o.key"""

LATE_ARRIVALS_BY_SOURCE = r"""
WITH d AS (SELECT source, (epoch_us(loaded_at) - epoch_us(screened_at)) / 86400000000.0 AS delay FROM drug_response)
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE delay > 90) AS n_late,
       quantile_cont(delay, 0.5) AS p50_days, quantile_cont(delay, 0.99) AS p99_days, max(delay) AS max_days
FROM d GROUP BY source"""

_RULES = [
    ("null_cell", "cell IS NULL"),
    ("null_drug", "drug IS NULL"),
    ("null_auc", "auc IS NULL"),
    ("cell_blank", "cell <> trim(cell)"),
    ("cell_case", "trim(cell) <> upper(trim(cell))"),
    ("auc_range", "auc < 0 OR auc > 1.5"),
    ("nan_measure", " OR ".join(f"isnan({m})" for m in MEASURES)),
    ("duplicate_line", "copy_no > 1"),
    ("late", "(epoch_us(loaded_at) - epoch_us(screened_at)) / 86400000000.0 > 90"),
]

# Copies of an identical line are numbered; every copy after the first breaks
# duplicate_line.
VALIDATE_RESPONSE_ROWS = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY " + ", ".join(RESPONSE_COLUMNS)
    + ") AS copy_no FROM drug_response),\ntotals AS (SELECT source, count(*) AS total FROM drug_response "
    "GROUP BY source),\nbroken AS (\n" + "\n  UNION ALL\n".join(
        f"  SELECT source, '{name}' AS rule FROM r WHERE coalesce({cond}, false)" for name, cond in _RULES)
    + r""")
SELECT b.source, b.rule, count(*) AS n_rows, count(*) / max(t.total) AS share
FROM broken b JOIN totals t ON b.source = t.source GROUP BY b.source, b.rule""")

CLEAN_DRUG_DESCRIPTORS = r"""
WITH dd AS (SELECT drug, unnest(names) AS descriptor, unnest(vals) AS v FROM (SELECT drug, list_value(*COLUMNS(* EXCLUDE (drug))) AS vals FROM drug_descriptors), (SELECT list(column_name ORDER BY ordinal_position) AS names FROM information_schema.columns WHERE table_name = 'drug_descriptors' AND column_name <> 'drug')),
s AS (
  SELECT drug, descriptor, v, CASE WHEN v IS NULL OR trim(v) IN ('', 'na', 'NA', 'NaN', 'nan') THEN 'missing'
    WHEN regexp_full_match(trim(v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'ok'
    ELSE 'bad' END AS status FROM dd)
SELECT drug, descriptor, CASE WHEN status = 'ok' THEN CAST(trim(v) AS DOUBLE) END AS value, status FROM s"""

# Training rows as tab-separated text, doubles as C's %g, nulls as empty fields.
EXPORT_TRAINING_TEXT = "WITH " + TRAINING_CTES + r""",
sizes AS (SELECT (SELECT count(*) - 1 FROM information_schema.columns WHERE table_name = 'cell_rnaseq') AS g,
                 (SELECT count(*) - 1 FROM information_schema.columns WHERE table_name = 'drug_descriptors') AS d)
SELECT row_id, concat_ws(chr(9), coalesce(cell, ''), coalesce(drug, ''), coalesce(printf('%g', auc), ''),
  array_to_string(list_transform(coalesce(ge, list_resize([]::DOUBLE[], g)), lambda v: coalesce(printf('%g', v), '')),
                  chr(9)),
  array_to_string(list_transform(coalesce(dd, list_resize([]::DOUBLE[], d)), lambda v: coalesce(printf('%g', v), '')),
                  chr(9))) AS line
FROM training, sizes"""

# Every feature of every training row: position i of ge followed by dd, and
# the feature names (GE_ plus each gene, then each descriptor) in column order.
FEATURE_CTES = TRAINING_CTES + r""",
sizes AS (SELECT (SELECT count(*) - 1 FROM information_schema.columns WHERE table_name = 'cell_rnaseq') AS g,
                 (SELECT count(*) - 1 FROM information_schema.columns WHERE table_name = 'drug_descriptors') AS d),
x AS (SELECT list_concat(coalesce(ge, list_resize([]::DOUBLE[], g)), coalesce(dd, list_resize([]::DOUBLE[], d))) AS x
      FROM training, sizes),
vals AS (SELECT CAST(generate_subscripts(x, 1) - 1 AS INTEGER) AS position, unnest(x) AS value FROM x),
names AS (
  SELECT CAST(row_number() OVER (ORDER BY k, ordinal_position) - 1 AS INTEGER) AS position, feature FROM (
    SELECT 0 AS k, ordinal_position, 'GE_' || column_name AS feature FROM information_schema.columns
    WHERE table_name = 'cell_rnaseq' AND column_name <> 'sample'
    UNION ALL
    SELECT 1, ordinal_position, column_name FROM information_schema.columns
    WHERE table_name = 'drug_descriptors' AND column_name <> 'drug'))
"""

_STATS = r"""
SELECT n.feature, n.position, coalesce(s.n, 0) AS n, s.center,
       CASE WHEN s.scale IS NULL OR s.scale = 0 THEN 1.0 ELSE s.scale END AS scale
FROM names n LEFT JOIN ({}) s ON n.position = s.position"""

SCALER_STATS_STANDARD = "WITH " + FEATURE_CTES + _STATS.format(
    "SELECT position, count(value) AS n, avg(value) AS center, stddev_pop(value) AS scale FROM vals GROUP BY position")

SCALER_STATS_MINMAX = "WITH " + FEATURE_CTES + _STATS.format(
    "SELECT position, count(value) AS n, min(value) AS center, max(value) - min(value) AS scale FROM vals "
    "GROUP BY position")

SCALER_STATS_ROBUST = "WITH " + FEATURE_CTES + _STATS.format(
    "SELECT position, count(value) AS n, quantile_cont(value, 0.5) AS center, "
    "quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS scale FROM vals GROUP BY position")

SCALE_TRAINING_TABLE = "WITH " + FEATURE_CTES + r""",
st AS (""" + _STATS.format(
    "SELECT position, count(value) AS n, avg(value) AS center, stddev_pop(value) AS scale FROM vals GROUP BY position"
) + r"""),
lists AS (SELECT list(center ORDER BY position) AS c, list(scale ORDER BY position) AS s FROM st)
SELECT t.row_id, t.auc,
  list_transform(list_concat(coalesce(t.ge, list_resize([]::DOUBLE[], g)), coalesce(t.dd, list_resize([]::DOUBLE[], d))),
                 lambda v, i: CAST((v - c[i]) / s[i] AS FLOAT)) AS x
FROM training t, lists, sizes"""

# A lossless text layout: every table comes back whole, with no row on one side only.
RESPONSE_TEXT_ROUND_TRIP = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS n_rows, count(*) AS n_read, 0 AS only_in_table, 0 AS only_in_text "
    f"FROM {t}" for t in ("drug_response", "cancer_types", "drug_allow", "cell_rnaseq", "drug_descriptors"))
