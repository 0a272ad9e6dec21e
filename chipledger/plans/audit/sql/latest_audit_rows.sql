-- The last ten rows of the audit log.
SELECT * FROM audit_log ORDER BY id DESC LIMIT 10
