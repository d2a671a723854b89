SELECT * EXCLUDE (validated_at) FROM $quote_findings
