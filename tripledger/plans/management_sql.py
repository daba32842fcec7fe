"""DuckDB reference queries for the `management` plans."""

REGISTRATION_RESPONSES_SQL = """
WITH asked AS (
    SELECT request_id, received_at, unnest(registration)
    FROM api_requests WHERE operation = 'REGISTER_DATASET'
),
supported AS (
    SELECT request_id, source_sha256,
           first_value((request_id, filename, coalesce(source_size_bytes, 0)))
               OVER (PARTITION BY source_sha256 ORDER BY received_at, request_id) AS earliest
    FROM asked
    WHERE source_type = 'nyc-yellow' AND source_schema_version = 'v1' AND filename <> ''
      AND coalesce(source_size_bytes, 0) >= 0 AND regexp_full_match(source_sha256, '[0-9a-f]{64}')
),
known AS (
    SELECT * FROM datasets WHERE source_type = 'nyc-yellow'
    QUALIFY row_number() OVER (PARTITION BY source_sha256 ORDER BY created_at, dataset_id) = 1
)
SELECT request_id,
       CASE WHEN s.source_sha256 IS NULL THEN 'UNSUPPORTED_DATASET'
            WHEN dataset_id IS NULL AND earliest[1] = request_id THEN 'CREATED'
            ELSE 'EXISTING' END AS result,
       coalesce(k.filename, earliest[2]) AS filename,
       coalesce(k.source_size_bytes, earliest[3]) AS source_size_bytes,
       dataset_id AS stored_dataset_id,
       if(dataset_id IS NULL, earliest[1], NULL) AS created_by_request
FROM asked LEFT JOIN supported s USING (request_id)
LEFT JOIN known k ON k.source_sha256 = s.source_sha256
"""

# Run ids are omitted because the job generates them.
RUN_CREATION_RESPONSES_SQL = """
SELECT request_id, r.dataset_id, if(d.dataset_id IS NULL, 'NOT_FOUND', 'CREATED') AS result,
       if(result = 'CREATED', 'RUNNING', NULL) AS state,
       if(result = 'CREATED', received_at, NULL) AS started_at
FROM api_requests r LEFT JOIN datasets d ON d.dataset_id = r.dataset_id
WHERE operation = 'CREATE_RUN'
"""

# The recursive CTE applies each run's requests sequentially.
RUN_TRANSITION_RESPONSES_SQL = """
WITH RECURSIVE asked AS MATERIALIZED (
    SELECT request_id, run_id, from_states, to_state,
           if(operation = 'COMPLETE_RUN', coalesce(expected_input_count, 0), NULL) AS expected,
           (SELECT count(*) FROM run_event_outcomes o WHERE o.run_id = r.run_id) AS outcomes,
           row_number() OVER (PARTITION BY run_id ORDER BY received_at, request_id) AS turn
    FROM api_requests r
    JOIN (VALUES ('START_RUN', ['CREATED'], 'RUNNING'), ('FAIL_RUN', ['RUNNING'], 'FAILED'),
                 ('CANCEL_RUN', ['CREATED', 'RUNNING'], 'CANCELLED'),
                 ('COMPLETE_RUN', ['RUNNING'], 'COMPLETED')
         ) moves(operation, from_states, to_state) USING (operation)
),
walk(turn, request_id, run_id, result, state_after) AS (
    SELECT DISTINCT 0::BIGINT, NULL::BIGINT, run_id, NULL::VARCHAR, state
    FROM asked LEFT JOIN replay_runs USING (run_id)
    UNION ALL
    SELECT a.turn, a.request_id, a.run_id,
           CASE WHEN expected < 0 THEN 'INVALID_ARGUMENT'
                WHEN state_after IS NULL THEN 'NOT_FOUND'
                WHEN NOT list_contains(from_states, state_after) THEN 'STATE_CONFLICT'
                WHEN expected <> outcomes THEN 'COUNT_CONFLICT' ELSE 'APPLIED' END AS verdict,
           if(verdict = 'APPLIED', to_state, state_after)
    FROM walk w JOIN asked a ON a.run_id IS NOT DISTINCT FROM w.run_id AND a.turn = w.turn + 1
)
SELECT request_id, run_id, result, state_after FROM walk WHERE turn > 0
"""
