-- uses: listed_alerts
WITH waits AS (
    SELECT *, epoch_us(lag(msg_time) OVER (ORDER BY list_index)) - epoch_us(msg_time) AS wait_us FROM listed_alerts
)
SELECT * EXCLUDE (msg_time, wait_us)
FROM waits
WHERE list_index < (SELECT least(min(list_index), 100) FROM waits WHERE wait_us >= 300000000)
