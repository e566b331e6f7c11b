-- Clopper-Pearson bounds of every count in the reports, by bisecting the binomial distribution.
-- uses: top_terms, arm_terms
WITH RECURSIVE counts AS (
    SELECT n, denom FROM top_terms WHERE n <= denom UNION SELECT n, denom FROM arm_terms
),
bounds AS (
    SELECT n, denom, 'low' AS side, n - 1 AS at_most, 0.975 AS chance FROM counts WHERE n > 0
    UNION ALL
    SELECT n, denom, 'high', n, 0.025 FROM counts WHERE n < denom
),
search AS (
    SELECT *, 0.5::DOUBLE AS p, 2 AS step FROM bounds
    UNION ALL
    SELECT n, denom, side, at_most, chance,
           p + pow(0.5, step) * sign(list_sum([
               exp(
                   lgamma(denom + 1) - lgamma(k + 1) - lgamma(denom - k + 1)
                   + k * ln(p) + (denom - k) * ln(1 - p)
               )
               FOR k IN range(at_most + 1)
           ]) - chance),
           step + 1
    FROM search
    WHERE step < 53
)
SELECT n,
       denom,
       coalesce(max(p) FILTER (side = 'low'), 0) AS ci_low,
       coalesce(max(p) FILTER (side = 'high'), 1) AS ci_high
FROM search
WHERE step = 53
GROUP BY n, denom
