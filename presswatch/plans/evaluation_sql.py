"""DuckDB SQL for the detector evaluation jobs."""

from presswatch.plans.inputs_sql import qualify_first_row

_LABELLED_SCORES = f"""(
    SELECT s.*, coalesce(shot_class, 0) = 1 AS positive
    FROM (SELECT * FROM score_log {qualify_first_row("factory, model_name, machine_name, shot_time", "log_id")}) s
    LEFT JOIN (SELECT * FROM labelled_shots {qualify_first_row("factory, machine_name, epoch_seconds", "label_id DESC")}) l
      ON s.factory = l.factory AND s.machine_name = l.machine_name AND floor(epoch(shot_time)) = epoch_seconds)"""

LOSS_HISTOGRAM = """
WITH losses AS (SELECT * FROM score_log WHERE isfinite(loss_mae)),
bins AS (
    SELECT factory, model_name, lo - if(lo = hi, 0.5, 0) AS low, hi + if(lo = hi, 0.5, 0) AS high,
           unnest(range(20))::INTEGER AS bin_no
    FROM (SELECT factory, model_name, min(loss_mae) AS lo, max(loss_mae) AS hi FROM losses GROUP BY ALL))
SELECT b.factory, b.model_name, bin_no, low + bin_no * (high - low) / 20 AS bin_low,
       low + (bin_no + 1) * (high - low) / 20 AS bin_high, count(loss_mae) AS n_scores
FROM bins b LEFT JOIN losses l ON b.factory = l.factory AND b.model_name = l.model_name
 AND bin_no = least(floor(20 * (loss_mae - low) / (high - low) + 1e-9), 19)
GROUP BY ALL
"""

DETECTOR_METRICS = f"""
SELECT *, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       sqrt(recall_score * tn / nullif(tn + fp, 0)) AS g_mean, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM (SELECT factory, model_name,
             count(*) FILTER (WHERE anomaly AND positive) AS tp,
             count(*) FILTER (WHERE anomaly AND NOT positive) AS fp,
             count(*) FILTER (WHERE NOT anomaly AND positive) AS fn,
             count(*) FILTER (WHERE NOT anomaly AND NOT positive) AS tn
      FROM {_LABELLED_SCORES} GROUP BY ALL)
"""

# AUC is computed from the rank sum of the positives (Mann-Whitney U), using average ranks for tied losses.
DETECTOR_ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY factory, model_name ORDER BY loss_mae)
              + (count(*) OVER (PARTITION BY factory, model_name, loss_mae) - 1) / 2 AS mean_rank
    FROM {_LABELLED_SCORES} WHERE isfinite(loss_mae)),
sums AS (
    SELECT factory, model_name, sum(mean_rank) FILTER (WHERE positive) AS ranks,
           count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS n
    FROM ranked GROUP BY ALL)
SELECT factory, model_name, tp + fn AS n_positive, tn + fp AS n_negative,
       (tp * tn + (tp * fp + fn * tn) / 2) / nullif(n_positive * n_negative, 0) AS flag_auc,
       (ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS loss_auc
FROM ({DETECTOR_METRICS}) LEFT JOIN sums USING (factory, model_name)
"""
