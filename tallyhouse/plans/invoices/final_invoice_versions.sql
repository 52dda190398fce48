SELECT * FROM invoice_versions QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_no DESC) = 1
