-- Missing, unreadable and implausible values per load date and field.
SELECT make_timestamp(epoch_us(created_at))::DATE AS load_date, column_name, count(*) AS n_rows,
       count(*) FILTER (raw_text = '?') AS n_missing, count(*) - count(number) - n_missing AS n_unreadable,
       CASE WHEN count(low) > 0 THEN count(*) FILTER (is_out_of_range) END AS n_out_of_range
FROM {{raw_values}}
GROUP BY load_date, column_name
