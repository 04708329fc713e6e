SELECT * FROM quote_requests JOIN request_validation USING (project_id) WHERE status = 'ok'
