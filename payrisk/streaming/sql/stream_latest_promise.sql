SELECT *, count(DISTINCT updated_promise_time::DATE) OVER (PARTITION BY promised_entity_id) > 1 AS rescheduled
FROM promises
WHERE updated_promise_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY promised_entity_id
                           ORDER BY recorded_at DESC NULLS LAST, updated_promise_time DESC) = 1
