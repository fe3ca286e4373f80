-- Each event with its user's running sum of value by time (nulls first) then id.
SELECT event_id, user_id, ts,
       sum(value) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_value
FROM events
