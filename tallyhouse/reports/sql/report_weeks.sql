-- The converted report rows with their week: the Sundays since 1 January, plus one.
SELECT *, year(biz_date)::INT AS cal_year,
       (strftime(biz_date, '%U')::INT - strftime(date_trunc('year', biz_date), '%U')::INT + 1) AS week_no
FROM ${converted_report}
