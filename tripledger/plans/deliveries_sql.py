"""DuckDB reference queries for `deliveries`."""

from tripledger.plans.shared_sql import SHA256_PATTERN, LOG_ORDER, RFC3339_PATTERN

# Fields of each payload type, as column name: (JSON key, camelCase JSON key, field type).
_ID_FIELDS = {
    "dataset_id": ("DatasetID", "datasetId", "text"),
    "run_id": ("RunID", "runId", "text"),
    "event_id": ("EventID", "eventId", "text"),
    "source_row_number": ("SourceRowNumber", "sourceRowNumber", "row"),
}
_TRIP_FIELDS = {
    **_ID_FIELDS,
    "source_sha256": ("SourceSHA256", "sourceSha256", "text"),
    "pickup_at": ("PickupAt", "pickupAt", "time"),
    "dropoff_at": ("DropoffAt", "dropoffAt", "time"),
    "pickup_zone_id": ("PickupZoneID", "pickupZoneId", "integer"),
    "dropoff_zone_id": ("DropoffZoneID", "dropoffZoneId", "integer"),
    "distance_milli_miles": ("DistanceMilliMiles", "distanceMilliMiles", "integer"),
    "fare_cents": ("FareCents", "fareCents", "integer"),
}
_REJECTION_FIELDS = {
    **_ID_FIELDS,
    "reason_code": ("ReasonCode", "reasonCode", "text"),
    "detail": ("Detail", "detail", "text"),
    "validation_policy_version": (
        "ValidationPolicyVersion",
        "validationPolicyVersion",
        "text",
    ),
}
# SQL templates that parse the JSON value `@` as each field type, returning NULL on a type mismatch.
_JSON_EXTRACTORS = {
    "text": "if(json_type(@) = 'VARCHAR', @ ->> '$', NULL)",
    "integer": "if(json_type(@) LIKE '%BIGINT', try((@ ->> '$')::BIGINT), NULL)",
    "row": "if(json_type(@) = 'UBIGINT', try((@ ->> '$')::BIGINT), NULL)",
    "time": f"if(regexp_full_match(@ ->> '$', {RFC3339_PATTERN}), try((@ ->> '$')::TIMESTAMPTZ), NULL)",
}


def _at(path: str) -> str:
    return f"nullif(body -> '$.{path}', 'null')"


def _build_payload_struct_sql(
    payload_key: str, fields: dict[str, tuple[str, str, str]]
) -> str:
    """Build a SQL struct of the payload's fields, with `present` and `well_typed` flags."""
    struct_fields = []
    type_checks = [f"coalesce(json_type({_at(payload_key)}), 'OBJECT') = 'OBJECT'"]
    for column, (key, camel_key, field_type) in fields.items():
        json_expr = f"coalesce({_at(f'{payload_key}.{key}')}, {_at(f'{payload_key}.{camel_key}')})"
        value_expr = _JSON_EXTRACTORS[field_type].replace("@", json_expr)
        struct_fields.append(f"{column} := {value_expr}")
        type_checks.append(f"({json_expr} IS NULL OR {value_expr} IS NOT NULL)")
    flags = f"present := {_at(payload_key)} IS NOT NULL, well_typed := {' AND '.join(type_checks)}"
    return f"struct_pack({flags}, {', '.join(struct_fields)})"


# `decoded` applies the analytics consumer's parsing rules and `loosely_read` the alert consumer's.
# `layout_status` is the status a record would have if its schema version were supported.
DECODED_LOG_CTES = f"""opened AS MATERIALIZED (
    SELECT * EXCLUDE (body), body ->> '$.schema_version' AS version, body ->> '$.kind' AS kind,
           json_type(body) = 'OBJECT'
               AND coalesce(json_type({_at("schema_version")}), 'VARCHAR') = 'VARCHAR'
               AND coalesce(json_type({_at("kind")}), 'VARCHAR') = 'VARCHAR' AS has_header,
           {_build_payload_struct_sql("trip", _TRIP_FIELDS)} AS t, {_build_payload_struct_sql("rejection", _REJECTION_FIELDS)} AS r
    FROM (SELECT DISTINCT *, try(decode(payload)::JSON) AS body FROM raw_events)
),
decoded AS (
    SELECT topic, partition_id, offset_id, message_key, payload, published_at, version, kind,
           CASE WHEN (has_header AND t.well_typed AND r.well_typed) IS NOT TRUE THEN 'MALFORMED'
                WHEN coalesce(kind, '') NOT IN ('TRIP', 'SOURCE_REJECTION') THEN 'UNSUPPORTED_KIND'
                WHEN t.present = (kind = 'TRIP') AND r.present = (kind <> 'TRIP') THEN 'OK'
                ELSE 'BRANCH_MISMATCH' END AS layout_status,
           if(layout_status = 'MALFORMED' OR version = 'raw-event:v1', layout_status,
              'UNSUPPORTED_VERSION') AS status,
           coalesce(t.dataset_id, r.dataset_id) AS dataset_id,
           coalesce(t.run_id, r.run_id) AS run_id, coalesce(t.event_id, r.event_id) AS event_id,
           t.source_sha256 AS source_sha256,
           coalesce(t.source_row_number, r.source_row_number, 0) AS source_row_number,
           t.pickup_at AS pickup_at, t.dropoff_at AS dropoff_at,
           if(t.present, coalesce(t.pickup_zone_id, 0), NULL) AS pickup_zone_id,
           t.dropoff_zone_id AS dropoff_zone_id,
           if(t.present, coalesce(t.distance_milli_miles, 0), NULL) AS distance_milli_miles,
           t.fare_cents AS fare_cents, r.reason_code AS reason_code,
           if(r.present, coalesce(r.detail, ''), NULL) AS detail,
           r.validation_policy_version AS validation_policy_version,
           CASE WHEN (dataset_id <> '' AND run_id <> '' AND regexp_full_match(event_id, {SHA256_PATTERN}))
                     IS NOT TRUE THEN 'BAD_ID'
                WHEN kind = 'SOURCE_REJECTION'
                THEN if(reason_code <> '' AND validation_policy_version <> '', NULL, 'BAD_REJECTION')
                WHEN regexp_full_match(source_sha256, {SHA256_PATTERN}) IS NOT TRUE THEN 'BAD_CHECKSUM'
                WHEN (pickup_at <= dropoff_at) IS NOT TRUE THEN 'BAD_TIME'
                WHEN least(pickup_zone_id, dropoff_zone_id) < 1 OR distance_milli_miles < 0
                THEN 'BAD_MEASURE' END AS fault
    FROM opened
),
first_trips AS (
    SELECT * FROM decoded WHERE status = 'OK' AND fault IS NULL AND kind = 'TRIP'
    QUALIFY row_number() OVER (PARTITION BY dataset_id, event_id ORDER BY {LOG_ORDER}) = 1
),
loosely_read AS (
    SELECT *,
           CASE WHEN (has_header AND t.well_typed) IS NOT TRUE THEN 'MALFORMED'
                WHEN version IS DISTINCT FROM 'raw-event:v1' THEN 'UNSUPPORTED_VERSION'
                WHEN kind = 'SOURCE_REJECTION' THEN NULL
                WHEN kind IS DISTINCT FROM 'TRIP' THEN 'UNSUPPORTED_KIND'
                WHEN (t.event_id <> '' AND t.dataset_id <> '') IS NOT TRUE THEN 'MISSING_TRIP'
           END AS reason
    FROM opened
),
evaluated AS (
    SELECT topic, partition_id, offset_id, published_at, t.dataset_id, t.event_id, t.pickup_at,
           t.dropoff_at, coalesce(t.distance_milli_miles, 0) AS distance_milli_miles, t.fare_cents
    FROM loosely_read WHERE reason IS NULL AND kind = 'TRIP'
)"""


def _build_resolution_ctes(records_sql: str) -> str:
    """Build CTEs that resolve decoded records against the ledgers.

    `records_sql` must select decoded records with a `sound` validity flag and a `pass` number.
    """
    return f"""{DECODED_LOG_CTES},
gated AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pass, {LOG_ORDER}) AS turn,
           CASE WHEN NOT sound THEN 'INVALID_RECORD'
                WHEN NOT EXISTS (FROM replay_runs r WHERE r.run_id = d.run_id
                                 AND r.dataset_id = d.dataset_id AND r.state = 'RUNNING')
                THEN 'RUN_NOT_RUNNING'
                WHEN kind = 'TRIP' AND NOT EXISTS (FROM datasets s WHERE s.dataset_id = d.dataset_id
                                                   AND s.source_sha256 = d.source_sha256)
                THEN 'SOURCE_MISMATCH' END AS refusal
    FROM ({records_sql}) d
),
claiming AS (
    SELECT * FROM gated ANTI JOIN run_event_outcomes USING (run_id, event_id)
    WHERE refusal IS NULL QUALIFY turn = min(turn) OVER (PARTITION BY run_id, event_id)
),
claims AS MATERIALIZED (
    SELECT *,
           CASE WHEN kind <> 'TRIP' THEN 'REJECTED'
                WHEN turn > min(turn) OVER (PARTITION BY dataset_id, event_id, kind)
                     OR EXISTS (FROM trip_events t
                                WHERE t.dataset_id = c.dataset_id AND t.event_id = c.event_id)
                THEN 'DUPLICATE' ELSE 'ACCEPTED' END AS outcome
    FROM claiming c
),
added_rejections AS (
    SELECT dataset_id, event_id, validation_policy_version, source_row_number, reason_code, detail
    FROM claims ANTI JOIN rejected_events USING (dataset_id, event_id, validation_policy_version)
    WHERE outcome = 'REJECTED'
    QUALIFY turn = min(turn) OVER (PARTITION BY dataset_id, event_id, validation_policy_version)
),
resolved AS (
    SELECT g.* EXCLUDE (reason_code),
           CASE WHEN NOT g.sound THEN 'INVALID_RECORD'
                WHEN o.outcome IS NOT NULL OR c.turn < g.turn THEN 'RETRY'
                ELSE coalesce(g.refusal, 'APPLIED') END AS result,
           if(result IN ('APPLIED', 'RETRY'), coalesce(o.outcome, c.outcome), NULL) AS outcome,
           if(result IN ('APPLIED', 'RETRY'), coalesce(o.reason_code, c.reason_code), NULL)
               AS reason_code
    FROM gated g
    LEFT JOIN run_event_outcomes o ON o.run_id = g.run_id AND o.event_id = g.event_id
    LEFT JOIN claims c ON c.run_id = g.run_id AND c.event_id = g.event_id
)"""


_FIRST_PASS = (
    "SELECT *, 1 AS pass, status = 'OK' AND fault IS NULL AS sound FROM decoded"
)
_REDRIVE_PASS = """SELECT *, 2, layout_status = 'OK' AND fault IS NULL FROM decoded
                   WHERE layout_status <> 'MALFORMED' AND version = 'raw-event:v2'"""

RESOLVED_LOG_CTES = _build_resolution_ctes(_FIRST_PASS)

DECODED_ENVELOPES_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT topic, partition_id, offset_id, status, kind, dataset_id, run_id, event_id, source_sha256,
       source_row_number, pickup_at, dropoff_at, pickup_zone_id, dropoff_zone_id,
       distance_milli_miles, fare_cents, reason_code, detail, validation_policy_version
FROM decoded WHERE status = 'OK'
UNION ALL BY NAME
SELECT topic, partition_id, offset_id, status FROM decoded WHERE status <> 'OK'
"""

FIELD_ERRORS_SQL = f"""
WITH {DECODED_LOG_CTES}
SELECT topic, partition_id, offset_id, kind, fault FROM decoded WHERE status = 'OK'
"""

DELIVERY_RESULTS_SQL = f"""
WITH {RESOLVED_LOG_CTES}
SELECT topic, partition_id, offset_id, result, outcome, reason_code FROM resolved
"""

ACKNOWLEDGEMENTS_SQL = f"""
WITH {RESOLVED_LOG_CTES}
SELECT run_id, 'ACK_STAGE_KAFKA_PUBLISHED' AS ack_stage,
       if(kind = 'TRIP', 'OUTCOME_ACCEPTED', 'OUTCOME_REJECTED') AS outcome_code, count(*) AS records
FROM resolved WHERE sound GROUP BY ALL
UNION ALL
SELECT run_id, 'ACK_STAGE_DATABASE_COMMITTED',
       'OUTCOME_' || if(outcome IN ('ACCEPTED', 'DUPLICATE', 'REJECTED'), outcome, 'UNSPECIFIED'),
       count(*)
FROM resolved WHERE sound GROUP BY ALL
"""

INSERTED_TRIPS_SQL = f"""
WITH {RESOLVED_LOG_CTES}
SELECT dataset_id, event_id, run_id, source_row_number, pickup_at, dropoff_at, pickup_zone_id,
       dropoff_zone_id, distance_milli_miles, fare_cents
FROM claims WHERE outcome = 'ACCEPTED'
"""

INSERTED_REJECTIONS_SQL = f"WITH {RESOLVED_LOG_CTES} SELECT * FROM added_rejections"

LATEST_DEAD_LETTERS_SQL = f"""
WITH {RESOLVED_LOG_CTES},
failures AS (
    SELECT 'analytics-v1' AS consumer_group, topic, partition_id, offset_id,
           published_at AS failed_at, result AS reason
    FROM resolved WHERE result NOT IN ('APPLIED', 'RETRY')
    UNION ALL
    SELECT 'alerts-v1', topic, partition_id, offset_id, published_at, reason
    FROM loosely_read WHERE reason IS NOT NULL
)
SELECT consumer_group,
       row_number() OVER (PARTITION BY consumer_group ORDER BY failed_at DESC, offset_id DESC,
                          partition_id DESC, topic DESC)::INTEGER AS item_number,
       topic, partition_id, offset_id, failed_at, reason,
       count(*) OVER (PARTITION BY consumer_group, reason) AS same_reason_count
FROM failures QUALIFY item_number <= 10
"""

REDRIVEN_RECORDS_SQL = f"""
WITH {_build_resolution_ctes(f"{_FIRST_PASS} UNION ALL {_REDRIVE_PASS}")}
SELECT topic, partition_id, offset_id, result, outcome FROM resolved WHERE pass = 2
"""
