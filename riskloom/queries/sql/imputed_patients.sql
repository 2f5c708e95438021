-- Every value that was filled in.
SELECT * EXCLUDE (flag) FROM {{imputation_flags}} WHERE flag = 1
