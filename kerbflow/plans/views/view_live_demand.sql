-- Live demand per window and pickup zone, with a lift that matches the displayed ratio.
SELECT
  * EXCEPT (demand_lift_pct, anomaly_band, _updated_ts),
  round(100 * (demand_ratio - 1)) AS demand_lift_pct,
  anomaly_band
FROM {live_demand_vs_baseline}
