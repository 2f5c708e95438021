"""Training, scoring and explanation of the study's classifiers.

Cross-validation needs ten models of each type, or fifty with calibration. Trained separately, each would scan the cohort
dozens or hundreds of times. Instead, all folds share every pass: tasks compute partial sums of gradients or split
counts per partition, Spark aggregates them, and only those small aggregates and the models leave the executors.
"""
