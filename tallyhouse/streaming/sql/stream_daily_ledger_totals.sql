-- The daily totals once every entry has arrived.
SELECT upper(entity) AS entity, entry_ts::DATE AS entry_day, subject_l1, count(*) AS entries,
       coalesce(sum(amount_converted) FILTER (amount_converted > 0), 0) AS money_in,
       coalesce(sum(-amount_converted) FILTER (amount_converted < 0), 0) AS money_out,
       count(*) - count(amount_converted) AS unconverted_entries
FROM ${converted_ledger}
GROUP BY ALL
