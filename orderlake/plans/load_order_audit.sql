SELECT * FROM core_audit
