"""Reference SQL for the deterministic split queries, runnable on DuckDB over
the project's tables registered as views under their own names.  The random
splits (hold-outs, stratified folds, the split plan's membership) have no
SQL; tests check their exact sizes and laws instead."""

from pairlab.plans.reference_sql_build import TRAINING_CTES

# Five consecutive folds of the training rows in row_id order: with
# q = n div 5 and r = n mod 5 the first r folds hold q + 1 rows.
FOLD_CTES = TRAINING_CTES + r""",
nq AS (SELECT count(*) // 5 AS q, count(*) % 5 AS r FROM training),
folds AS (
  SELECT row_id, CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS INTEGER)
         AS fold
  FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS p FROM training), nq)
"""

KFOLD_SPLIT = "WITH " + FOLD_CTES + "SELECT row_id, fold FROM folds"

FOLDS_FROM_WIDE = "WITH " + FOLD_CTES + "SELECT fold, row_id FROM folds"

FOLDS_TO_WIDE = "WITH " + FOLD_CTES + r"""
SELECT CAST(pos AS INTEGER) AS pos,
  max(CASE WHEN fold = 0 THEN row_id END) AS f0, max(CASE WHEN fold = 1 THEN row_id END) AS f1,
  max(CASE WHEN fold = 2 THEN row_id END) AS f2, max(CASE WHEN fold = 3 THEN row_id END) AS f3,
  max(CASE WHEN fold = 4 THEN row_id END) AS f4
FROM (SELECT fold, row_id, row_number() OVER (PARTITION BY fold ORDER BY row_id) - 1 AS pos FROM folds)
GROUP BY pos"""

TAKE_SPLIT = "WITH " + FOLD_CTES + r"""
SELECT CASE WHEN f.fold = 0 THEN 'vl' ELSE 'tr' END AS role, t.row_id, t.auc, t.ge, t.dd
FROM training t JOIN folds f ON t.row_id = f.row_id"""

# Sizes of the split plan follow from n: te = ceil(0.1 n); of the m = n - te
# other rows, k = 1 validates on ceil(0.1 n) and k > 1 cuts m into k folds.
SPLIT_SUMMARY = "WITH " + TRAINING_CTES + r""",
nn AS (SELECT count(*) AS n, CAST(ceil(0.1 * count(*)) AS BIGINT) AS t FROM training),
fs AS (SELECT k, unnest(range(k)) AS fold FROM (SELECT unnest([5, 7, 10, 15, 20]) AS k)),
vl AS (
  SELECT 1 AS k, 0 AS fold, t AS n_rows FROM nn
  UNION ALL
  SELECT k, fold, CASE WHEN fold < (n - t) % k THEN (n - t) // k + 1 ELSE (n - t) // k END FROM fs, nn)
SELECT 0 AS k, 0 AS fold, 'te' AS role, t AS n_rows, t / n AS share FROM nn
UNION ALL SELECT k, fold, 'vl', n_rows, n_rows / n FROM vl, nn
UNION ALL SELECT k, fold, 'tr', n - t - n_rows, (n - t - n_rows) / n FROM vl, nn"""

# Five consecutive folds in (drug, cell, auc) order; cells with rows in a fold
# and outside it.
GROUP_LEAKAGE = "WITH " + TRAINING_CTES + r""",
nq AS (SELECT count(*) // 5 AS q, count(*) % 5 AS r FROM training),
ordered AS (SELECT cell, row_number() OVER (ORDER BY drug, cell, auc NULLS FIRST, row_id) - 1 AS p FROM training),
f AS (SELECT cell, CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS fold
      FROM ordered, nq),
shared AS (SELECT DISTINCT a.fold, a.cell FROM f a
           WHERE EXISTS (SELECT 1 FROM f b WHERE b.cell = a.cell AND b.fold <> a.fold)),
all_folds AS (SELECT unnest(range(5)) AS fold)
SELECT CAST(a.fold AS INTEGER) AS fold, count(s.cell) AS n_shared,
       coalesce(list_slice(list(s.cell ORDER BY s.cell) FILTER (WHERE s.cell IS NOT NULL), 1, 3), [])
         AS examples
FROM all_folds a LEFT JOIN shared s ON a.fold = s.fold
GROUP BY a.fold"""
