-- The reports that are newer than all earlier arrivals of their rover.
-- uses: rover_reports
SELECT * FROM rover_reports WHERE newest_before IS NULL OR event_time > newest_before
