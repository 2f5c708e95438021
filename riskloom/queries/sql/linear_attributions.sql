-- Each feature's effect on the log-odds, less its mean effect.
WITH effects AS (
    SELECT patient_id, feature_name,
           coalesce(sum(weight / spread * (
               if(term_kind = 'numeric', try_cast(feature_value AS DOUBLE), (feature_value = level_name)::INT) - center
           )), 0) AS effect
    FROM {{feature_values}} LEFT JOIN linear_terms USING (feature_name)
    GROUP BY patient_id, feature_name
), explained AS (
    SELECT patient_id, feature_name, effect - avg(effect) OVER (PARTITION BY feature_name) AS shap_value,
           sum(effect) OVER (PARTITION BY patient_id)
               + (SELECT coalesce(sum(weight * (1 - center) / spread), 0)
                   FROM linear_terms WHERE term_kind = 'intercept') AS log_odds
    FROM effects
)
SELECT patient_id, feature_name, shap_value, avg(log_odds) OVER () AS base_value, log_odds FROM explained
