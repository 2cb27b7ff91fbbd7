"""Catalog comments for non-obvious columns, applied to every column with a matching name."""

COLUMN_COMMENTS = {
    "trip_id": "Hash of vendor, times, zones, distance and total. Repeated rows share it.",
    "trip_duration_minutes": "On the wall clock, ignoring clock changes.",
    "source_year": "The year under which the trip was delivered, whenever it was driven.",
    "source_month": "The month under which the trip was delivered, whenever it was driven.",
    "pickup_day_of_week": "1 is Sunday and 7 is Saturday.",
    "bucket_day_of_week": "1 is Sunday and 7 is Saturday.",
    "reasons": "The names of all quality rules that the trip breaks, joined by commas.",
    "weather_condition": "Snow, Rain, Cold, Hot or Clear/Other: the first that applies.",
    "estimated_event_end_ts_local": "The start plus the usual length of such a game.",
    "catchment_type": "A zone at the venue is primary, one around it is nearby.",
    "event_phase": "Pre-event, During-event or Post-event. Any overlap with the game is during.",
    "relative_hour_from_start": "Whole hours from the start of the game, negative before it.",
    "flow_window": "Into the catchment before the game, or out of it afterwards, by pickup time.",
    "observed_days": "The dates on which the zone had a trip in this hour.",
    "avg_trip_count": "Mean trips per hour over the observed days only.",
    "baseline_avg_trip_count": "Normal trips for this zone, month, weekday and hour or window.",
    "baseline_p90_trip_count": "Nine in ten such hours had at most this many trips.",
    "demand_lift_pct": "Percent above the baseline, negative below it, null without one.",
    "event_day_lift_vs_avg_hour_pct": "Percent above the zone's mean hour around this game.",
    "live_request_count": "Requests of any status, late and repeated ones included.",
    "demand_ratio": "Live requests over the baseline, so that 1 is normal.",
    "anomaly_band": "Elevated, High and Critical are surges. Else Normal, Low or No Baseline.",
    "_rescued": "The original text of whatever did not fit the column types.",
    "_source_file": "The landed file that the row came from.",
    "_ingest_ts": "When that file was ingested.",
    "_updated_ts": "When the table was rebuilt.",
}
