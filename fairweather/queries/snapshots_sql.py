"""DuckDB reference SQL for the snapshot queries."""

FILE_AUDIT = """
    SELECT file_id, collector_id, data_type, snapshot_date,
        CASE WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
             WHEN json_array_length(document) = 0 THEN 'empty' ELSE 'ok' END AS file_state,
        coalesce(json_array_length(document), 0)::BIGINT AS n_records, has_csv
    FROM (
        SELECT *, TRY_CAST(file_text AS JSON) AS document,
            bool_or(file_format = 'csv') OVER (PARTITION BY collector_id, data_type, snapshot_date) AS has_csv
        FROM snapshot_files)
    WHERE file_format = 'json'"""

RETENTION_REPORT = """
    SELECT data_type, snapshot_date, (DATE '2024-12-31' - snapshot_date)::INT AS age_days,
        age_days > 7 AS expired, count(*) AS n_files, sum(strlen(file_text))::BIGINT AS n_bytes
    FROM snapshot_files GROUP BY data_type, snapshot_date"""
