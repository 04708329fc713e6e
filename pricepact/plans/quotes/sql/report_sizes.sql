WITH record AS (
    SELECT project_id, 'material_summary_report' AS report FROM material_summary_report
    UNION ALL SELECT project_id, 'customer_report' FROM customer_report
    UNION ALL SELECT project_id, 'agreement_report_condensed' FROM agreement_report_condensed
    UNION ALL SELECT project_id, 'agreement_report_long' FROM agreement_report_long
), chosen AS (
    SELECT project_id, report
    FROM accepted_requests
    JOIN (VALUES (1, 'material_summary_report'), (2, 'customer_report'),
                 (3, 'agreement_report_condensed'), (4, 'agreement_report_long')) t (digit, report)
        ON report_options[digit] = '1'
)
SELECT project_id, report, 'ok' AS status, count(record.report) AS row_count
FROM chosen LEFT JOIN record USING (project_id, report) GROUP BY project_id, report
UNION ALL
SELECT project_id, 'none', status, 0 FROM request_validation WHERE status <> 'ok'
