-- uses: signal_base
SELECT CAST(date_trunc('month', first_email_date) AS DATE) AS cohort_month,
       strftime(date_trunc('month', first_email_date), '%b %Y') AS cohort_label,
       count(*) AS cohort_mortgages,
       avg(had_intent) * 100 AS intent_rate,
       avg(is_switched) * 100 AS switch_rate,
       avg(reached_email_clicked) * 100 AS click_rate
FROM signal_base
WHERE in_cohort = 1
GROUP BY date_trunc('month', first_email_date)
HAVING count(*) >= 10
