WITH findings AS $bar_findings
SELECT * FROM $verdicts
