, arrivals AS (
    SELECT *, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS landing_day FROM invoice_lines
), marked AS (
    SELECT *, landing_day > min(landing_day) OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date,
                                                                price, customer_id, country) AS again,
           try_strptime(invoice_date, '%m/%d/%y %H:%M') IS NULL AS unparsed
    FROM arrivals
), days AS (
    SELECT landing_day, count(DISTINCT source_file) AS files, count(*) AS records,
           count(*) FILTER (WHERE again) AS redelivered, count(*) FILTER (WHERE unparsed) AS unparsed_times
    FROM marked GROUP BY landing_day
), calendar AS (
    SELECT CAST(unnest(generate_series((SELECT min(landing_day) FROM days), (SELECT max(landing_day) FROM days),
                                       INTERVAL 1 DAY)) AS DATE) AS landing_day
), filled AS (
    SELECT c.landing_day, coalesce(files, 0) AS files, coalesce(records, 0) AS records,
           coalesce(redelivered, 0) AS redelivered, coalesce(unparsed_times, 0) AS unparsed_times
    FROM calendar c LEFT JOIN days USING (landing_day)
), usual AS (
    SELECT *, CASE WHEN count(*) OVER w = 28 THEN avg(records) OVER w END AS usual_records
    FROM filled WINDOW w AS (ORDER BY landing_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT landing_day, files, records, redelivered, unparsed_times, usual_records,
       CASE WHEN records = 0 THEN 'missing' WHEN records < usual_records / 2 THEN 'low'
            WHEN records > usual_records * 2 THEN 'high' END AS alert
FROM usual ORDER BY landing_day
