SELECT * FROM aggregate_findings
