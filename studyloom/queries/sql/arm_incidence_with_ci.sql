-- uses: arm_terms, exact_intervals
SELECT actarm, aeterm, n, denom, n / denom AS proportion, ci_low, ci_high
FROM arm_terms
JOIN exact_intervals USING (n, denom)
