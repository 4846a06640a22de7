-- Cleanup at 2026-04-01 with 730 days retention: cutoff and deleted / kept counts.
SELECT TIMESTAMPTZ '2024-04-01 00:00:00+00' AS cutoff,
       (SELECT count(*) FROM sensor_readings WHERE recorded_at < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS deleted_readings,
       (SELECT count(*) FROM alert_history WHERE triggered_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
                                            AND status IN ('acknowledged', 'resolved')) AS deleted_alerts,
       (SELECT count(*) FROM sensor_readings WHERE NOT recorded_at < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS kept_readings,
       (SELECT count(*) FROM alert_history WHERE NOT coalesce(triggered_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
                                            AND status IN ('acknowledged', 'resolved'), false)) AS kept_alerts
