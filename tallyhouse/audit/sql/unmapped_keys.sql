-- The keys that no lookup row matches.
SELECT lookup, entity, key_value, count(*) AS row_count
FROM ${lookup_uses} ANTI JOIN ${lookup_listings} USING (lookup, lookup_key)
GROUP BY ALL
