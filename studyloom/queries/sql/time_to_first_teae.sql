-- uses: population, teaes
WITH followed AS (
    SELECT *,
           (
               SELECT min(aestdt)
               FROM teaes
               WHERE teaes.usubjid = population.usubjid AND aestdt BETWEEN rfxstdt AND rfendt
           ) AS onset
    FROM population
    WHERE rfxstdt <= rfendt
),
days AS (
    SELECT actarm,
           (coalesce(onset, rfendt) - rfxstdt + 1)::INTEGER AS study_day,
           count(onset) AS n_events,
           count(*) - count(onset) AS n_censored
    FROM followed
    GROUP BY 1, 2
),
at_risk AS (
    SELECT actarm,
           study_day,
           (
               SELECT sum(n_events + n_censored)::BIGINT
               FROM days AS later
               WHERE later.actarm = days.actarm AND later.study_day >= days.study_day
           ) AS n_at_risk,
           n_events,
           n_censored
    FROM days
)
SELECT *,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY actarm ORDER BY study_day) AS event_free
FROM at_risk
