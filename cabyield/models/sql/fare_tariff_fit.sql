WITH spreads AS (
    SELECT source_month, count(*) AS trip_count, avg(x) AS mean_x, avg(t) AS mean_t, avg(y) AS mean_y,
           var_pop(x) AS xx, var_pop(t) AS tt, var_pop(y) AS yy,
           covar_pop(x, t) AS xt, covar_pop(x, y) AS xy, covar_pop(t, y) AS ty,
           if(xx * tt - xt * xt > 1e-12 * xx * tt, xx * tt - xt * xt, NULL) AS determinant,
           (xy * tt - ty * xt) / determinant AS per_mile,
           (ty * xx - xy * xt) / determinant AS per_minute
    FROM (SELECT source_month, trip_distance AS x, secs / 60 AS t, fare_amount AS y
          FROM valid
          WHERE ratecodeid = 1 AND secs <= 10800 AND trip_distance <= 100)
    GROUP BY source_month
)
SELECT source_month, trip_count, mean_y - per_mile * mean_x - per_minute * mean_t AS base_fare, per_mile, per_minute,
       sqrt(abs(yy - per_mile * xy - per_minute * ty)) AS rmse
FROM spreads
