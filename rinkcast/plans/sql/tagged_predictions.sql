-- The predictions in files whose path names their member.
-- reads: prediction_file_manifest
SELECT member_predictions.*, lookback, family, replica
FROM member_predictions JOIN prediction_file_manifest USING (run_season, file_path)
WHERE replica IS NOT NULL
