SELECT DISTINCT * EXCLUDE (raw_values) FROM cleaned_payments
