"""Reference SQL for the queries over runs, histories and predictions,
runnable on DuckDB over the project's tables registered as views under their
own names.  The patience and plateau rules are checked against a direct
simulation in the tests instead, and the sketch-based median by its rank
error."""

# Distinct log rows with 1-based epochs (training.log counts from 0) and NaN
# metrics as null.
HISTORY_CTES = r"""
raw AS (SELECT DISTINCT * FROM run_epochs),
hist AS (
  SELECT run_id, fold, log_file,
         CAST(CASE WHEN log_file = 'training.log' THEN epoch + 1 ELSE epoch END AS INTEGER) AS epoch,
         CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss,
         CASE WHEN isnan(mean_absolute_error) THEN NULL ELSE mean_absolute_error END AS mean_absolute_error,
         CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS val_loss,
         CASE WHEN isnan(val_mean_absolute_error) THEN NULL ELSE val_mean_absolute_error END
           AS val_mean_absolute_error,
         CASE WHEN isnan(lr) THEN NULL ELSE lr END AS lr
  FROM raw)
"""

LOAD_RUN_HISTORIES = "WITH " + HISTORY_CTES + r"""
SELECT h.run_id, h.fold, h.epoch, concat_ws('.', r.opt, r.clr_mode) AS config, r.data_src,
       h.loss, h.mean_absolute_error, h.val_loss, h.val_mean_absolute_error, h.lr
FROM hist h LEFT JOIN runs r ON h.run_id = r.run_id"""

BEST_CTES = HISTORY_CTES + r""",
long AS (
  SELECT run_id, fold, 'val_loss' AS metric, val_loss AS value, epoch FROM hist
  UNION ALL SELECT run_id, fold, 'val_mean_absolute_error', val_mean_absolute_error, epoch FROM hist),
mins AS (SELECT run_id, fold, metric, min(value) AS best_value FROM long WHERE value IS NOT NULL
         GROUP BY run_id, fold, metric),
best AS (
  SELECT m.run_id, m.fold, m.metric, CAST(min(l.epoch) AS INTEGER) AS best_epoch, m.best_value
  FROM mins m JOIN long l ON l.run_id = m.run_id AND l.fold = m.fold AND l.metric = m.metric
   AND l.value = m.best_value
  GROUP BY m.run_id, m.fold, m.metric, m.best_value)
"""

BEST_EPOCH = "WITH " + BEST_CTES + "SELECT run_id, fold, metric, best_epoch, best_value FROM best"

MEAN_CONVERGENCE_EPOCH = "WITH " + BEST_CTES + r"""
SELECT r.data_src, r.target_name, r.opt, r.clr_mode, count(*) AS n_runs, avg(b.best_epoch) AS mean_epoch,
       min(b.best_epoch) AS min_epoch, max(b.best_epoch) AS max_epoch, stddev_samp(b.best_epoch) AS stddev_epoch,
       avg(b.best_value) AS mean_value
FROM best b JOIN runs r ON b.run_id = r.run_id
WHERE b.metric = 'val_loss'
GROUP BY r.data_src, r.target_name, r.opt, r.clr_mode"""

SKIP_WARMUP_CTES = HISTORY_CTES + r""",
skipped AS (
  SELECT * EXCLUDE (rn, cnt) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold ORDER BY epoch) AS rn,
           count(*) OVER (PARTITION BY run_id, fold) AS cnt FROM hist)
  WHERE cnt <= 2 OR rn > 2)
"""

SKIP_WARMUP = "WITH " + SKIP_WARMUP_CTES + r"""
SELECT run_id, fold, epoch, loss, val_loss, mean_absolute_error, val_mean_absolute_error, lr FROM skipped"""

LEARNING_CURVES = "WITH " + HISTORY_CTES + r"""
SELECT run_id, fold, epoch, 'loss' AS metric, 'Loss' AS label, loss AS train, val_loss AS val, lr FROM hist
UNION ALL
SELECT run_id, fold, epoch, 'mean_absolute_error', 'Mean Absolute Error', mean_absolute_error,
       val_mean_absolute_error, lr FROM hist"""

CURVE_RANGE = "WITH " + SKIP_WARMUP_CTES + r""",
vals AS (
  SELECT run_id, fold, 'loss' AS metric, loss AS v FROM skipped
  UNION ALL SELECT run_id, fold, 'loss', val_loss FROM skipped
  UNION ALL SELECT run_id, fold, 'mean_absolute_error', mean_absolute_error FROM skipped
  UNION ALL SELECT run_id, fold, 'mean_absolute_error', val_mean_absolute_error FROM skipped)
SELECT run_id, fold, metric, min(v) - 0.1 * (max(v) - min(v)) AS lower, max(v) + 0.1 * (max(v) - min(v)) AS upper
FROM vals GROUP BY run_id, fold, metric"""

# Baseline runs (nn_reg0, sgd, no cyclical rate) against the other nn_reg0 runs
# of the same data source, replicate and target.
PAIR_CTES = HISTORY_CTES + r""",
pairs AS (
  SELECT b.run_id AS baseline_run, c.run_id AS candidate_run
  FROM runs b JOIN runs c ON b.data_src = c.data_src AND b.replicate = c.replicate
   AND b.target_name = c.target_name AND b.run_id <> c.run_id
  WHERE b.model_name = 'nn_reg0' AND b.opt = 'sgd' AND b.clr_mode IS NULL AND c.model_name = 'nn_reg0'),
valid AS (SELECT run_id, fold, epoch, val_loss FROM hist WHERE val_loss IS NOT NULL),
bbest AS (
  SELECT v.run_id, v.fold, min(v.epoch) AS epoch, m.value FROM valid v
  JOIN (SELECT run_id, fold, min(val_loss) AS value FROM valid GROUP BY run_id, fold) m
    ON v.run_id = m.run_id AND v.fold = m.fold AND v.val_loss = m.value
  GROUP BY v.run_id, v.fold, m.value),
cmp AS (
  SELECT p.baseline_run, p.candidate_run, b.fold, CAST(b.epoch AS INTEGER) AS baseline_epoch,
         b.value AS baseline_value,
         (SELECT CAST(min(c.epoch) AS INTEGER) FROM valid c WHERE c.run_id = p.candidate_run AND c.fold = b.fold
            AND c.val_loss < b.value) AS reach_epoch
  FROM pairs p JOIN bbest b ON b.run_id = p.baseline_run
  WHERE EXISTS (SELECT 1 FROM valid c WHERE c.run_id = p.candidate_run AND c.fold = b.fold))
"""

COMPARE_RUNS = "WITH " + PAIR_CTES + r"""
SELECT m.baseline_run, m.candidate_run, m.fold, m.baseline_epoch, m.baseline_value, m.reach_epoch,
       c.val_loss AS reach_value
FROM cmp m LEFT JOIN valid c ON c.run_id = m.candidate_run AND c.fold = m.fold AND c.epoch = m.reach_epoch"""

ALIGN_RUNS = "WITH " + PAIR_CTES + r""",
b AS (SELECT p.baseline_run, p.candidate_run, h.fold, h.epoch, h.val_loss FROM pairs p
      JOIN hist h ON h.run_id = p.baseline_run),
c AS (SELECT p.baseline_run, p.candidate_run, h.fold, h.epoch, h.val_loss FROM pairs p
      JOIN hist h ON h.run_id = p.candidate_run)
SELECT coalesce(b.baseline_run, c.baseline_run) AS baseline_run, coalesce(b.candidate_run, c.candidate_run)
         AS candidate_run, coalesce(b.fold, c.fold) AS fold, coalesce(b.epoch, c.epoch) AS epoch,
       b.val_loss AS baseline_val, c.val_loss AS candidate_val
FROM b FULL JOIN c ON b.baseline_run = c.baseline_run AND b.candidate_run = c.candidate_run
 AND b.fold = c.fold AND b.epoch = c.epoch"""

CONVERGENCE_SPEEDUP = "WITH " + PAIR_CTES + r"""
SELECT r.data_src, r.opt, r.clr_mode, count(*) AS n_pairs, count(m.reach_epoch) AS n_reached,
       avg(m.reach_epoch / m.baseline_epoch) AS mean_ratio, avg(m.baseline_epoch - m.reach_epoch) AS mean_saved
FROM cmp m JOIN runs r ON r.run_id = m.candidate_run
GROUP BY r.data_src, r.opt, r.clr_mode"""

# Cyclical rate after i = epoch * 2500 batches: base 1e-4, peak 1e-3, step 2000,
# gamma 0.999994.
CYCLICAL_RATE_AUDIT = r"""
WITH logs AS (
  SELECT DISTINCT e.run_id, e.fold, e.epoch, r.clr_mode, e.lr, e.epoch * 2500.0 AS i
  FROM run_epochs e JOIN runs r ON e.run_id = r.run_id
  WHERE e.log_file = 'krs_history.csv' AND r.clr_mode IS NOT NULL),
cyc AS (SELECT *, floor(1 + i / 4000.0) AS c FROM logs),
tri AS (SELECT *, abs(i / 2000.0 - 2 * c + 1) AS x FROM cyc),
rate AS (
  SELECT *, 1e-4 + (1e-3 - 1e-4) * greatest(0, 1 - x) *
    CASE clr_mode WHEN 'trng1' THEN 1.0 WHEN 'trng2' THEN 1.0 / pow(2, c - 1) WHEN 'exp' THEN pow(0.999994, i) END
    AS expected
  FROM tri)
SELECT run_id, fold, epoch, clr_mode, lr, expected, abs(lr - expected) / expected AS rel_diff FROM rate"""

RUN_NAME_CHECK = r"""
WITH named AS (
  SELECT run_id, concat_ws('.', data_src, model_name, CASE WHEN starts_with(model_name, 'nn') THEN opt END,
           clr_mode, 'cvf' || cv_folds, target_name) || '_' || strftime(started_at, '%Y-%-m-%-d_h%-H-m%-M') AS name
  FROM runs)
SELECT run_id, name, coalesce(regexp_extract(run_id, '^(.*)\.[^.]*$', 1) = name, false) AS matches FROM named"""

RUN_HEALTH = r"""
WITH e AS (
  SELECT run_id, fold, CASE WHEN log_file = 'training.log' THEN epoch + 1 ELSE epoch END AS epoch,
         (val_loss IS NULL OR isnan(val_loss)) AS miss FROM run_epochs),
g AS (
  SELECT run_id, fold, count(*) AS n_rows, count(DISTINCT epoch) AS n_epochs,
         sum(CAST(miss AS BIGINT)) AS n_missing, max(epoch) FILTER (WHERE NOT miss) AS last_ok
  FROM e GROUP BY run_id, fold)
SELECT g.run_id, g.fold, g.n_rows, g.n_epochs, g.n_rows - g.n_epochs AS n_repeated, g.n_missing,
       (SELECT CAST(min(epoch) AS INTEGER) FROM e WHERE e.run_id = g.run_id AND e.fold = g.fold
          AND (g.last_ok IS NULL OR e.epoch > g.last_ok)) AS diverged_from,
       g.run_id IN (SELECT run_id FROM runs) AS known
FROM g"""

RUN_PARAMS = r"""
WITH kv AS (
  SELECT run_id, 'started_at' AS key, strftime(started_at, '%Y-%m-%d %H:%M:%S.%f') AS value FROM runs
  UNION ALL SELECT run_id, 'data_src', data_src FROM runs
  UNION ALL SELECT run_id, 'model_name', model_name FROM runs
  UNION ALL SELECT run_id, 'opt', opt FROM runs
  UNION ALL SELECT run_id, 'clr_mode', clr_mode FROM runs
  UNION ALL SELECT run_id, 'cv_folds', CAST(cv_folds AS VARCHAR) FROM runs
  UNION ALL SELECT run_id, 'target_name', target_name FROM runs
  UNION ALL SELECT run_id, 'scaler', scaler FROM runs
  UNION ALL SELECT run_id, 'dr_rate', CAST(dr_rate AS VARCHAR) FROM runs
  UNION ALL SELECT run_id, 'batch_size', CAST(batch_size AS VARCHAR) FROM runs
  UNION ALL SELECT run_id, 'epochs', CAST(epochs AS VARCHAR) FROM runs
  UNION ALL SELECT run_id, 'replicate', CAST(replicate AS VARCHAR) FROM runs
  UNION ALL SELECT run_id, 'n_features', CAST(n_features AS VARCHAR) FROM runs)
SELECT run_id, key, value, CAST(row_number() OVER (PARTITION BY run_id ORDER BY key) AS INTEGER) AS rank
FROM kv WHERE value IS NOT NULL"""

# Distinct predictions with a prediction, of regression runs, and their scores.
SCORE_CTES = r"""
preds AS (
  SELECT DISTINCT p.* FROM run_predictions p JOIN runs r ON p.run_id = r.run_id
  WHERE r.model_name <> 'nn_cls0' AND p.y_pred IS NOT NULL),
scores AS (
  SELECT run_id, fold, split, count(*) AS n,
    CASE WHEN sum((y_true - m) * (y_true - m)) = 0
         THEN CASE WHEN sum((y_true - y_pred) * (y_true - y_pred)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((y_true - y_pred) * (y_true - y_pred)) / sum((y_true - m) * (y_true - m)) END AS r2,
    avg(abs(y_true - y_pred)) AS mae, median(abs(y_true - y_pred)) AS median_ae,
    avg((y_true - y_pred) * (y_true - y_pred)) AS mse,
    sum((y_true - y_pred) * (y_true - y_pred)) AS ss_res, sum((y_true - m) * (y_true - m)) AS ss_tot
  FROM (SELECT *, avg(y_true) OVER (PARTITION BY run_id, fold, split) AS m FROM preds)
  GROUP BY run_id, fold, split)
"""

REGRESSION_SCORES = "WITH " + SCORE_CTES + "SELECT run_id, fold, split, n, r2, mae, median_ae, mse FROM scores"

R2_SMOOTHED_SCORES = "WITH " + SCORE_CTES + r"""
SELECT run_id, fold, split, 1 - ss_res / (ss_tot + 1e-7) AS r2_smoothed FROM scores"""

ADJUSTED_R2_SCORES = "WITH " + SCORE_CTES + r"""
SELECT s.run_id, s.fold, s.split, s.n, r.n_features AS p,
       1 - (1 - s.r2) * (s.n - 1) / nullif(s.n - r.n_features - 1, 0) AS adjusted_r2
FROM scores s JOIN runs r ON s.run_id = r.run_id"""

OVERFIT_GAP = "WITH " + SCORE_CTES + r"""
SELECT t.run_id, t.fold, t.mae AS mae_tr, v.mae AS mae_vl, v.mae - t.mae AS gap, t.r2 AS r2_tr, v.r2 AS r2_vl
FROM scores t JOIN scores v ON t.run_id = v.run_id AND t.fold = v.fold AND t.split = 'tr' AND v.split = 'vl'"""

RUN_LEADERBOARD = "WITH " + SCORE_CTES + r""",
cfg AS (
  SELECT r.data_src, r.target_name, r.model_name, r.opt, r.clr_mode, r.scaler, count(DISTINCT s.run_id) AS n_runs,
         avg(s.r2) AS mean_r2, min(s.r2) AS min_r2, avg(s.mae) AS mean_mae
  FROM scores s JOIN runs r ON s.run_id = r.run_id WHERE s.split = 'te'
  GROUP BY r.data_src, r.target_name, r.model_name, r.opt, r.clr_mode, r.scaler)
SELECT *, CAST(rank() OVER (PARTITION BY data_src, target_name ORDER BY mean_r2 DESC) AS INTEGER) AS rank FROM cfg"""

# ROC area by counting every (positive, negative) pair of a group, ties one half.
CLASSIFICATION_SCORES = r"""
WITH preds AS (
  SELECT DISTINCT p.* FROM run_predictions p JOIN runs r ON p.run_id = r.run_id
  WHERE r.model_name = 'nn_cls0' AND p.y_pred IS NOT NULL),
grp AS (SELECT run_id, fold, split, count(*) AS n, avg(CAST(y_true = y_pred AS DOUBLE)) AS f1_micro
        FROM preds GROUP BY run_id, fold, split),
pairs AS (
  SELECT a.run_id, a.fold, a.split,
         sum(CASE WHEN a.y_pred > b.y_pred THEN 1.0 WHEN a.y_pred = b.y_pred THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS n_pairs
  FROM preds a JOIN preds b ON a.run_id = b.run_id AND a.fold = b.fold AND a.split = b.split
  WHERE a.y_true = 1 AND b.y_true <> 1
  GROUP BY a.run_id, a.fold, a.split),
rec AS (
  SELECT run_id, fold, split, avg(r) AS balanced_accuracy FROM (
    SELECT run_id, fold, split, y_true, avg(CAST(y_true = y_pred AS DOUBLE)) AS r FROM preds
    GROUP BY run_id, fold, split, y_true) GROUP BY run_id, fold, split)
SELECT g.run_id, g.fold, g.split, g.n, p.wins / p.n_pairs AS auroc, g.f1_micro, r.balanced_accuracy
FROM grp g LEFT JOIN pairs p USING (run_id, fold, split) JOIN rec r USING (run_id, fold, split)"""

# Bin b of 100 holds lo + b*w <= y < lo + (b+1)*w; the last bin also holds hi.
TARGET_HISTOGRAM = r"""
WITH preds AS (SELECT DISTINCT * FROM run_predictions),
rng AS (
  SELECT run_id, fold, split,
         CASE WHEN min(y_true) = max(y_true) THEN min(y_true) - 0.5 ELSE min(y_true) END AS lo,
         CASE WHEN min(y_true) = max(y_true) THEN max(y_true) + 0.5 ELSE max(y_true) END AS hi
  FROM preds GROUP BY run_id, fold, split),
bins AS (SELECT r.*, b.range AS bin, (r.hi - r.lo) / 100 AS w FROM rng r, range(100) b)
SELECT p.run_id, p.fold, p.split, CAST(b.bin AS INTEGER) AS bin, b.lo + b.bin * b.w AS lower, count(*) AS n
FROM preds p JOIN bins b ON p.run_id = b.run_id AND p.fold = b.fold AND p.split = b.split
 AND p.y_true >= b.lo + b.bin * b.w AND (p.y_true < b.lo + (b.bin + 1) * b.w OR b.bin = 99)
GROUP BY p.run_id, p.fold, p.split, b.bin, b.lo, b.w"""
