-- uses: price_fences
SELECT check_id, name, price, lower_fence, upper_fence FROM check_lines JOIN price_fences USING (name)
WHERE lower_fence - price > 1e-6 OR price - upper_fence > 1e-6
