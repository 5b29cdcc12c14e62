"""Reference SQL for the streaming queries: each states the final result
over the whole table, which the stream must reach whatever its batches."""

INGEST_RESPONSE_STREAM = r"""
SELECT DISTINCT * FROM drug_response WHERE cell IS NOT NULL AND drug IS NOT NULL"""

UPSERT_RESPONSE_FACTS = r"""
WITH v AS (SELECT DISTINCT * FROM drug_response WHERE cell IS NOT NULL AND drug IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY source, cell, drug, screened_at
                                   ORDER BY loaded_at DESC, auc DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY source, cell, drug, screened_at) AS n_versions FROM v)
SELECT source, cell, drug, screened_at, study, auc, ic50, loaded_at, n_versions FROM r WHERE rn = 1"""

STREAM_PAIRS_PER_TYPE = r"""
WITH pairs AS (SELECT DISTINCT cell, drug FROM drug_response WHERE cell IS NOT NULL AND drug IS NOT NULL)
SELECT t.cancer_type, count(*) AS n_pairs
FROM cancer_types t LEFT JOIN pairs p ON t.cell = p.cell
WHERE t.cancer_type IS NOT NULL GROUP BY t.cancer_type"""

STREAM_BEST_EPOCH = r"""
WITH e AS (
  SELECT run_id, fold, CAST(CASE WHEN log_file = 'training.log' THEN epoch + 1 ELSE epoch END AS INTEGER) AS epoch,
         CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS v FROM run_epochs),
b AS (SELECT run_id, fold, min(v) AS best_value, count(DISTINCT epoch) AS n_epochs FROM e GROUP BY run_id, fold)
SELECT b.run_id, b.fold, (SELECT min(epoch) FROM e WHERE e.run_id = b.run_id AND e.fold = b.fold
                           AND e.v = b.best_value) AS best_epoch, b.best_value, b.n_epochs
FROM b WHERE b.best_value IS NOT NULL"""

STREAM_MONTHLY_SCREENS = r"""
SELECT source, CAST(date_trunc('month', screened_at) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(screened_at)) / 86400000000.0 > 90) AS n_late,
       avg(auc) AS mean_auc
FROM drug_response GROUP BY ALL"""

STREAM_RUN_SCORES = r"""
WITH p AS (
  SELECT DISTINCT p.* FROM run_predictions p JOIN runs r ON p.run_id = r.run_id
  WHERE r.model_name <> 'nn_cls0' AND p.y_pred IS NOT NULL)
SELECT run_id, fold, split, count(*) AS n, avg(abs(y_true - y_pred)) AS mae,
       avg((y_true - y_pred) * (y_true - y_pred)) AS mse
FROM p GROUP BY run_id, fold, split"""
