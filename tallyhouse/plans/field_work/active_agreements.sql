SELECT job_id, account_id, line_items, visits, agreement.*,
    CASE WHEN agreement.time_zone IN (SELECT name FROM pg_timezone_names()) THEN agreement.time_zone ELSE 'UTC' END
        AS known_zone
FROM service_jobs WHERE is_deleted IS NOT TRUE AND agreement.status = 'active'
