-- The converted report with one column per day of the month.
WITH slotted AS (
    SELECT period, item, amount_converted,
           unnest([CASE WHEN date_trunc('month', biz_date) = period THEN strftime(biz_date, 'd%d')
                        ELSE 'other_days' END,
                   'total']) AS slot
    FROM ${converted_report}
)
SELECT * FROM slotted PIVOT (
    sum(amount_converted) FOR slot IN (
        'd01', 'd02', 'd03', 'd04', 'd05', 'd06', 'd07', 'd08', 'd09', 'd10', 'd11', 'd12', 'd13', 'd14', 'd15', 'd16',
        'd17', 'd18', 'd19', 'd20', 'd21', 'd22', 'd23', 'd24', 'd25', 'd26', 'd27', 'd28', 'd29', 'd30', 'd31',
        'other_days', 'total')
)
