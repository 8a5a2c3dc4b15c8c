-- First-time fix per eligible technical-fault case (DuckDB). Views: fact_service_case, service_orders (staged).
WITH eligible AS (
    SELECT case_id FROM fact_service_case
    WHERE case_type = 'TECHNICAL_FAULT' AND coalesce(case_status, '') <> 'CANCELLED'
), firsts AS (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (PARTITION BY case_id ORDER BY actual_start_at, service_order_id) AS rn
        FROM service_orders o
        WHERE order_status = 'COMPLETED' AND actual_start_at IS NOT NULL AND completed_at IS NOT NULL
          AND case_id IS NOT NULL
    ) WHERE rn = 1
), kept AS (
    SELECT f.* FROM firsts f JOIN eligible USING (case_id)
    WHERE f.completed_at <= TIMESTAMP '2026-08-04 12:00:00' - INTERVAL 30 DAY
)
SELECT k.case_id,
       k.service_order_id AS first_service_order_id,
       k.completed_at AS first_completed_at,
       k.resolution_code AS first_resolution_code,
       CASE WHEN k.resolution_code IS NULL THEN NULL
            WHEN k.resolution_code IN ('FIXED', 'ADJUSTED', 'REPLACED_COMPONENT', 'NO_FAULT_FOUND')
                 AND NOT EXISTS (
                     SELECT 1 FROM service_orders o
                     WHERE o.case_id = k.case_id AND o.service_order_id <> k.service_order_id
                       AND o.order_type IN ('CORRECTIVE_REPAIR', 'EMERGENCY_REPAIR')
                       AND o.actual_start_at > k.completed_at
                       AND o.actual_start_at <= k.completed_at + INTERVAL 30 DAY)
            THEN TRUE ELSE FALSE END AS first_time_fixed
FROM kept k
