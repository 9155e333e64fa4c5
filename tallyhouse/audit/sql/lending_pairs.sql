-- Who lends to whom.
SELECT DISTINCT upper(l.entity) AS lender, upper(a.entity) AS borrower
FROM ledger_entries AS l JOIN account_register AS a ON a.account_no = l.other_card
WHERE subject_l1 = '借入借出' AND amount < 0 AND a.account_no <> '' AND lender <> borrower
