-- uses: staged_deliveries
SELECT * EXCLUDE (received_at) FROM staged_deliveries
