-- Repeat failure per eligible resolved technical-fault case (DuckDB). View: fact_service_case (with resolved_at).
WITH t AS (
    SELECT * FROM fact_service_case
    WHERE case_type = 'TECHNICAL_FAULT' AND coalesce(case_status, '') <> 'CANCELLED'
      AND asset_id IS NOT NULL AND fault_category IS NOT NULL
)
SELECT e.case_id, e.asset_id, e.fault_category, e.resolved_at,
       EXISTS (
           SELECT 1 FROM t c
           WHERE c.asset_id = e.asset_id AND c.fault_category = e.fault_category AND c.case_id <> e.case_id
             AND c.created_at > e.resolved_at AND c.created_at <= e.resolved_at + INTERVAL 30 DAY
       ) AS repeat_failure
FROM t e
WHERE e.resolved_at IS NOT NULL AND e.resolved_at <= TIMESTAMP '2026-08-04 12:00:00' - INTERVAL 30 DAY
