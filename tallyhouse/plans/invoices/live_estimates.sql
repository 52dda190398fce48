SELECT * FROM estimate_versions
QUALIFY row_number() OVER (PARTITION BY estimate_id ORDER BY version_no DESC) = 1 AND is_deleted IS NOT TRUE
