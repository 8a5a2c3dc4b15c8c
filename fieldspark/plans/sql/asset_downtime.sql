-- Merged downtime hours per asset (DuckDB): a self-join formulation of interval merging.
-- View: service_orders (staged). An interval starts an island when no other interval covers its start
-- strictly before it in (start, end) order; islands are then the running count of such starts.
WITH iv AS (
    SELECT asset_id, service_order_id,
           downtime_start_at AS s,
           least(downtime_end_at, TIMESTAMP '2026-08-04 12:00:00') AS e
    FROM service_orders
    WHERE coalesce(order_status, '') <> 'CANCELLED'
      AND downtime_start_at IS NOT NULL AND downtime_end_at IS NOT NULL
      AND downtime_end_at > downtime_start_at
      AND downtime_start_at < TIMESTAMP '2026-08-04 12:00:00'
), starts AS (
    SELECT a.* FROM iv a
    WHERE NOT EXISTS (
        SELECT 1 FROM iv b
        WHERE b.asset_id = a.asset_id AND b.s <= a.s AND b.e >= a.s
          AND (b.s < a.s OR (b.s = a.s AND (b.e > a.e OR (b.e = a.e AND b.service_order_id < a.service_order_id))))
    )
), islands AS (
    SELECT st.asset_id, st.s AS island_start,
           (SELECT max(x.e) FROM iv x WHERE x.asset_id = st.asset_id AND x.s >= st.s
              AND x.s < coalesce((SELECT min(n.s) FROM starts n WHERE n.asset_id = st.asset_id AND n.s > st.s),
                                 TIMESTAMP '9999-12-31 00:00:00')) AS island_end
    FROM starts st
)
SELECT asset_id, sum(epoch(island_end) - epoch(island_start)) / 3600.0 AS downtime_hours
FROM islands GROUP BY asset_id
