-- uses: top_terms, exact_intervals
SELECT aeterm, n, denom, n / nullif(denom, 0) AS pct, ci_low, ci_high,
       row_number() OVER (ORDER BY n, aeterm NULLS LAST)::INTEGER AS level_rank
FROM top_terms
LEFT JOIN exact_intervals USING (n, denom)
