WITH events AS (
    SELECT *, moment::DATE AS queue_date, row_number() OVER (ORDER BY moment, step DESC) AS turn
    FROM (SELECT unnest([dolocationid, pulocationid]) AS location_id, unnest([dropoff_at, pickup_at]) AS moment,
                 unnest([1, -1]) AS step
          FROM valid)
    WHERE location_id IS NOT NULL
),
balances AS (SELECT *, sum(step) OVER (PARTITION BY location_id, queue_date ORDER BY turn) AS balance FROM events),
queues AS (
    SELECT *, balance - least(0, min(balance) OVER (PARTITION BY location_id, queue_date ORDER BY turn)) AS queue
    FROM balances
),
moves AS (
    SELECT *, queue - lag(queue, 1, 0) OVER (PARTITION BY location_id, queue_date ORDER BY turn) AS move FROM queues
),
days AS (
    SELECT location_id, queue_date,
           count(*) FILTER (step = 1) AS dropoffs,
           count(*) FILTER (step = -1) AS pickups,
           count(*) FILTER (move = -1) AS served,
           max(queue)::BIGINT AS longest_queue,
           list(epoch_us(moment) ORDER BY turn) FILTER (move = 1) AS arrivals,
           list(epoch_us(moment) ORDER BY turn) FILTER (move = -1) AS departures
    FROM moves
    GROUP BY ALL
)
SELECT * EXCLUDE (arrivals, departures),
       list_avg([departures[cab] - arrivals[cab] FOR cab IN range(1, served + 1)]) / 6e7 AS avg_wait_min
FROM days
