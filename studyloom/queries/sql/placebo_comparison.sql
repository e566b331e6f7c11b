-- uses: arm_terms
WITH fourfold AS (
    SELECT a.actarm, aeterm, a.n AS n_arm, a.denom AS denom_arm, p.n AS n_placebo,
           p.denom AS denom_placebo, a.n + p.n AS affected, a.denom + p.denom AS everyone
    FROM arm_terms AS a
    JOIN arm_terms AS p USING (aeterm)
    WHERE a.actarm <> 'Placebo' AND p.actarm = 'Placebo' AND a.n + p.n > 0
),
tested AS (
    SELECT * EXCLUDE (affected, everyone),
           n_arm / denom_arm - n_placebo / denom_placebo AS risk_difference,
           greatest(1e-300, list_sum([
               exp(
                   lgamma(denom_arm + 1) + lgamma(denom_placebo + 1) + lgamma(affected + 1)
                   + lgamma(everyone - affected + 1) - lgamma(everyone + 1) - lgamma(k + 1)
                   - lgamma(denom_arm - k + 1) - lgamma(affected - k + 1)
                   - lgamma(denom_placebo - affected + k + 1)
               )
               FOR k IN generate_series(n_arm, least(affected, denom_arm))
           ])) AS p_value
    FROM fourfold
),
scaled AS (
    SELECT *, p_value / cume_dist() OVER (PARTITION BY actarm ORDER BY p_value) AS adjusted
    FROM tested
)
SELECT * EXCLUDE (adjusted),
       min(adjusted) OVER (PARTITION BY actarm ORDER BY p_value DESC) AS q_value
FROM scaled
