"""Reference SQL for the jobs in `archive`."""

from sunledger.plans.shared_sql import (
    ARCHIVED,
    CUTOVER,
    READING,
    build_daily_rollup_sql,
)

IMPORT_ARCHIVE_CSV = rf"""
WITH {ARCHIVED},
split AS (
    SELECT file_id, line_no,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN string_split(regexp_replace(line, '\r$', ''), ',')] AS fields
    FROM archive_csv_lines WHERE line_no > 1),
formed AS (
    SELECT file_id, line_no, CASE
        WHEN len(fields) IN (5, 7)
         AND (fields[1] IS NULL OR regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\dT00:00:00Z')
              AND try_cast(fields[1][:10] AS DATE) >= DATE '0001-01-01')
         AND list_bool_and([f IS NULL OR regexp_full_match(f, '[+-]?\d+')
                            AND try_cast(f AS BIGINT) IS NOT NULL FOR f IN fields[2:3]])
         AND list_bool_and([f IS NULL
                            OR regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                            AND isfinite(try_cast(f AS DOUBLE)) IS TRUE FOR f IN fields[4:]])
        THEN fields END AS fields
    FROM split),
typed AS (
    SELECT file_id, line_no, fields IS NULL AS malformed, fields[1][:10]::TIMESTAMP AS bucket_1d,
           fields[2]::BIGINT AS sensor_id, fields[3]::BIGINT AS plan_id,
           fields[4]::DOUBLE AS energy_1d, fields[5]::DOUBLE AS total,
           fields[6]::DOUBLE AS power_avg, fields[7]::DOUBLE AS power_max
    FROM formed),
checked AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN bucket_1d IS NULL OR sensor_id IS NULL OR plan_id IS NULL THEN 'missing_key'
        WHEN sensor_id NOT IN (SELECT id FROM sensors) THEN 'unknown_sensor'
        WHEN plan_id NOT IN (SELECT id FROM tariff_plans) THEN 'unknown_plan'
        WHEN EXISTS (FROM archived AS a
                     WHERE a.sensor_id = typed.sensor_id AND a.bucket_1d = typed.bucket_1d)
        THEN 'already_archived' END AS problem
    FROM typed)
SELECT file_id, line_no,
       coalesce(problem, CASE row_number() OVER (PARTITION BY problem, sensor_id, bucket_1d
                                                 ORDER BY file_id, line_no)
                         WHEN 1 THEN 'loaded' ELSE 'duplicate' END) AS outcome,
       bucket_1d, sensor_id, plan_id, energy_1d, total, power_avg, power_max
FROM checked"""

ADVANCE_ARCHIVE_CUTOVER = f"""
WITH {ARCHIVED}, {READING}
SELECT *, 'archive' AS origin FROM archived
UNION ALL
SELECT *, 'computed' FROM ({build_daily_rollup_sql("reading")}) ANTI JOIN archived USING (sensor_id, bucket_1d)
WHERE bucket_1d > {CUTOVER} AND bucket_1d <= TIMESTAMP '2023-01-17'"""

EXPORT_ARCHIVE_CSV = (
    f"WITH {ARCHIVED} SELECT *, year(bucket_1d)::INT AS export_year FROM archived"
)
