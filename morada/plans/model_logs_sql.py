"""DuckDB SQL equivalents of the jobs in `model_logs`."""

_VALID_PREDICTIONS = """
SELECT *, y_pred - y_true AS e FROM (SELECT DISTINCT * FROM logged_predictions)
WHERE isfinite(y_true) AND isfinite(y_pred)"""

_R2 = "CASE WHEN count(DISTINCT y_true) > 1 THEN 1 - sum(e * e) / (count(*) * var_pop(y_true)) END"

REGRESSION_METRICS = f"""
SELECT transacao, model, coalesce(scored, 0) AS n, logged - coalesce(scored, 0) AS skipped, mae, rmse, r2
FROM (SELECT transacao, model, count(DISTINCT listing_id) AS logged FROM logged_predictions GROUP BY 1, 2)
LEFT JOIN (SELECT transacao, model, count(*) AS scored, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, {_R2} AS r2
           FROM ({_VALID_PREDICTIONS}) GROUP BY 1, 2) USING (transacao, model)"""

MODEL_SCOREBOARD = f"""
WITH entrants AS (SELECT DISTINCT transacao, model FROM logged_predictions), usable AS ({_VALID_PREDICTIONS}),
skipped AS (
    SELECT transacao, listing_id, entrants.model FROM usable JOIN entrants USING (transacao)
    EXCEPT SELECT transacao, listing_id, model FROM usable),
scores AS (
    SELECT transacao, model, count(*) AS common, {_R2} AS r2, 100 * avg(abs(e / nullif(y_true, 0))) AS mape
    FROM usable ANTI JOIN skipped USING (transacao, listing_id) GROUP BY 1, 2)
SELECT transacao, model, coalesce(common, 0) AS listings, r2, mape,
    row_number() OVER (PARTITION BY transacao ORDER BY r2 DESC NULLS LAST, model) AS place
FROM entrants LEFT JOIN scores USING (transacao, model)"""

ERROR_BY_SEGMENT = f"""
SELECT p.transacao, model, coalesce(tipo, 'nao_identificado') AS tipo,
    CASE WHEN quartos IS NULL THEN 'unknown' WHEN quartos >= 4 THEN '4+' ELSE quartos::VARCHAR END AS bedrooms,
    count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, 100 * avg(abs(e) / y_true) AS mape,
    100 * median(abs(e) / y_true) AS median_ape
FROM ({_VALID_PREDICTIONS}) p JOIN located_listings USING (listing_id) WHERE y_true > 0 GROUP BY 1, 2, 3, 4"""

_BEST_TRIALS_PER_RUN = """
SELECT * EXCLUDE (finished_at) FROM tuning_trials WHERE isfinite(mae)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mae, trial_no) = 1"""

BEST_TRIAL = f"""
SELECT * FROM (
    SELECT run_id, count(DISTINCT trial_no) AS trials, count(DISTINCT trial_no) FILTER (isfinite(mae)) AS scored
    FROM tuning_trials GROUP BY 1)
LEFT JOIN ({_BEST_TRIALS_PER_RUN}) USING (run_id)"""

PENDING_TRIALS = """
SELECT run_id, trial_no, [0.001, 0.01, 0.1][trial_no // 81 + 1]::DOUBLE AS lr, trial_no // 27 % 3 + 1 AS hidden_layers,
    [32, 64, 128][trial_no // 9 % 3 + 1]::BIGINT AS neurons,
    ['relu', 'tanh', 'sigmoid'][trial_no // 3 % 3 + 1] AS activation,
    [0.2, 0.3, 0.5][trial_no % 3 + 1]::DOUBLE AS dropout
FROM (SELECT run_id, unnest(range(243)) AS trial_no FROM (SELECT DISTINCT run_id FROM tuning_trials))
ANTI JOIN tuning_trials USING (run_id, trial_no)"""

HYPERPARAMETER_EFFECTS = rf"""
SELECT transacao, axis, setting, count(*) AS trials, count(*) - count(*) FILTER (isfinite(mae)) AS diverged,
    avg(r2) FILTER (isfinite(r2)) AS mean_r2, stddev_pop(r2) FILTER (isfinite(r2)) AS sd_r2, count(won) AS wins
FROM (
    SELECT transacao, mae, r2, won, unnest(['lr', 'hidden_layers', 'neurons', 'activation', 'dropout']) AS axis,
        unnest([regexp_replace(lr::DECIMAL(18, 12)::VARCHAR, '\.?0*$', ''), hidden_layers::VARCHAR, neurons::VARCHAR,
                activation, regexp_replace(dropout::DECIMAL(18, 12)::VARCHAR, '\.?0*$', '')]) AS setting
    FROM (SELECT DISTINCT * FROM tuning_trials)
    LEFT JOIN (SELECT run_id, trial_no, true AS won FROM ({_BEST_TRIALS_PER_RUN})) USING (run_id, trial_no))
GROUP BY 1, 2, 3"""
