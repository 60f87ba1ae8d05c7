WITH candidates AS (
    SELECT service_id, service_name, website, is_closed, not_changed_since, true AS is_listed FROM services
    UNION ALL
    SELECT service_id, obs_service.name, obs_service.website, obs_service.is_closed,
           obs_service.not_changed_since, false
    FROM observations
    WHERE service_id IS NOT NULL
)
SELECT * EXCLUDE (is_listed),
       CASE WHEN is_listed THEN 'kept'
            WHEN service_id IN (SELECT service_id FROM services) THEN 'updated' ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY service_id
    ORDER BY not_changed_since DESC, is_listed DESC, service_name DESC, website DESC, is_closed DESC
) = 1
