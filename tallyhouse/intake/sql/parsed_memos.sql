-- The rows of a relation `entries`, with memo fields where its column `structured` is true.
WITH split AS (
    SELECT *,
           CASE WHEN structured THEN string_split(upper(memo), '/') END AS parts,
           coalesce(regexp_matches(subject_l3, '系统佣金|被盗刷|保证金'), false) AS is_short
    FROM entries
),
pieces AS (
    SELECT *,
           CASE WHEN NOT is_short THEN parts[6] END AS full_note,
           CASE WHEN NOT is_short THEN list_transform(parts, lambda part:
               CASE WHEN regexp_full_match(replace(part, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)? *')
                    THEN TRY_CAST(trim(replace(part, ',', '')) AS DECIMAL(20, 6)) END) END AS numbers,
           string_split(translate(full_note, '０１２３４５６７８９', '0123456789'), '*') AS fx
    FROM split
)
SELECT * EXCLUDE (structured, parts, is_short, full_note, numbers, fx)
         REPLACE (CASE WHEN structured THEN upper(memo) ELSE memo END AS memo),
       parts[1] AS subject_l4,
       numbers[2] AS quantity,
       numbers[3] AS unit_price,
       numbers[4] AS duration,
       CASE WHEN is_short THEN parts[2] ELSE parts[5] END AS counterparty,
       CASE WHEN is_short THEN parts[3] ELSE full_note END AS note,
       CASE WHEN contains(full_note, '预付') THEN 'Y' END AS prepaid,
       CASE WHEN contains(full_note, '套餐') THEN 'Y' END AS bundle,
       translate(fx[2], '0123456789().+?:', '') AS memo_currency,
       TRY_CAST(regexp_extract(fx[2], '\d+(\.\d+)?') AS DECIMAL(20, 6)) AS foreign_amount,
       TRY_CAST(regexp_extract(fx[3], '\d+(\.\d+)?') AS DECIMAL(20, 6)) AS memo_rate
FROM pieces
