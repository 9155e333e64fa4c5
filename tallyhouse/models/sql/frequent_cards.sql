-- The cards in at least one of every 500 entries that have a card.
SELECT other_card, count(*) AS entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM ledger_entries
WHERE other_card <> ''
GROUP BY other_card
QUALIFY entries * 500 >= total_entries
