-- One row per valid measured time and bucket edge of its measure; a null edge is infinity.
WITH measured AS (
    SELECT day, window_start, endpoint, unnest([
        {'measure': 'request', 'value': duration_s,
            'edges': [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, NULL]},
        {'measure': 'inference', 'value': inference_s,
            'edges': [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, NULL]},
        {'measure': 'preprocess', 'value': preprocess_s,
            'edges': [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, NULL]}
    ], max_depth := 2)
    FROM {{distinct_calls}}
)
SELECT * EXCLUDE (edges), generate_subscripts(edges, 1)::INT AS bucket_no, unnest(edges)::DOUBLE AS upper_edge
FROM measured
WHERE isfinite(value) AND value >= 0
