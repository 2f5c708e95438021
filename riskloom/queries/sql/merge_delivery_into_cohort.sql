-- The cohort after the cleaned delivery was upserted.
WITH delivered AS {{cleaned_delivery}}
SELECT *, if(patient_id IN (SELECT patient_id FROM patient_records), 'updated', 'inserted') AS merge_action
FROM delivered
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM patient_records ANTI JOIN delivered USING (patient_id)
