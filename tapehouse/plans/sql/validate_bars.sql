SELECT * EXCLUDE (validated_at) FROM $bar_findings
