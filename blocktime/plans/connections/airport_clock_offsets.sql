WITH routes AS (
    SELECT origin, dest, count(*) AS n, quantile_disc(date_diff('minute', sched_dep, sched_arr), 0.5) AS usual
    FROM timed_flights
    WHERE cancelled = 0 AND diverted = 0 AND origin != dest AND sched_arr IS NOT NULL
    GROUP BY ALL
), votes AS (
    SELECT inbound.dest AS airport,
           utc_offset_minutes + 15 * round(((inbound.usual - back.usual + 2160) % 1440 - 720) / 30)::INTEGER AS vote,
           count(*) AS n_agreeing, sum(least(inbound.n, back.n)) AS n
    FROM routes inbound
    JOIN routes back ON back.origin = inbound.dest AND back.dest = inbound.origin
    JOIN airports ON airport_code = inbound.origin AND utc_offset_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT airport, utc_offset_minutes AS listed_offset, vote AS inferred_offset,
       (sum(n_agreeing) OVER (PARTITION BY airport))::BIGINT AS n_neighbours, n_agreeing
FROM votes LEFT JOIN airports ON airport_code = airport
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY n_agreeing DESC, n DESC, vote DESC) = 1
