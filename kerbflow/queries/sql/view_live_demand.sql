SELECT * REPLACE (round(100 * demand_ratio) - 100 AS demand_lift_pct) FROM live_demand_vs_baseline
