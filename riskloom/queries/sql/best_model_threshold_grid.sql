-- The best model's thresholds. Rounding to eight places first keeps binary noise from deciding a tie.
SELECT model_type, threshold,
       round_even(round(COLUMNS(['accuracy', 'precision', 'recall', 'f1']) * 10000, 8), 0) / 10000,
       tp AS true_positive, fp AS false_positive, tn AS true_negative, fn AS false_negative
FROM {{threshold_counts}}
WHERE model_type = (SELECT model_type FROM {{best_pooled_model}})
