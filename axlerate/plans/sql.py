"""Specification SQL (DuckDB dialect) stating what each query returns.

Each constant reads the tables as views named after them (``sensor_samples``,
``recordings``, ``bucket_history``, ...). The tests compare every query with its
constant; the SQL is the specification, the Spark jobs are the implementation.
Shared steps are spelled out once below and concatenated into each statement.
"""

from __future__ import annotations

_EVENT_TYPE = "regexp_extract(regexp_extract({p}, '([^/]*)$', 1), '^(.*)_[^_]*$', 1)"


def _event_type(path: str) -> str:
    return _EVENT_TYPE.format(p=path)


_CH = "accel_x, accel_y, accel_z, gyro_roll, gyro_pitch, gyro_yaw"

# Usable samples with their event type.
_SAMPLES = f"""
s AS (
  SELECT source_file, {_event_type('source_file')} AS event_type, label, "timestamp", {_CH}
  FROM sensor_samples
  WHERE "timestamp" IS NOT NULL AND label IS NOT NULL
)"""

# Per-sample lags and jerk per microsecond.
_JERK = """
lagged AS (
  SELECT *,
    lag(accel_x) OVER w AS last_accel_x, lag(accel_y) OVER w AS last_accel_y,
    lag(accel_z) OVER w AS last_accel_z, lag("timestamp") OVER w AS last_timestamp
  FROM s
  WINDOW w AS (PARTITION BY event_type, label ORDER BY "timestamp" ASC NULLS FIRST,
    accel_x ASC NULLS FIRST, accel_y ASC NULLS FIRST, accel_z ASC NULLS FIRST,
    gyro_roll ASC NULLS FIRST, gyro_pitch ASC NULLS FIRST, gyro_yaw ASC NULLS FIRST)
),
j AS (
  SELECT *,
    CASE WHEN last_accel_x IS NULL OR last_timestamp IS NULL THEN 0.0
      ELSE (accel_x - last_accel_x) / NULLIF("timestamp" - last_timestamp, 0) END AS jerk_x,
    CASE WHEN last_accel_y IS NULL OR last_timestamp IS NULL THEN 0.0
      ELSE (accel_y - last_accel_y) / NULLIF("timestamp" - last_timestamp, 0) END AS jerk_y,
    CASE WHEN last_accel_z IS NULL OR last_timestamp IS NULL THEN 0.0
      ELSE (accel_z - last_accel_z) / NULLIF("timestamp" - last_timestamp, 0) END AS jerk_z
  FROM lagged
)"""

# One-second buckets, with the epoch second kept as sec.
def _buckets(keys: str = "event_type, label", source: str = "s") -> str:
    return f"""
b AS (
  SELECT "timestamp" // 1000000 AS sec, {keys},
    avg(accel_x) AS accel_x, avg(accel_y) AS accel_y, avg(accel_z) AS accel_z,
    avg(gyro_roll) AS gyro_roll, avg(gyro_pitch) AS gyro_pitch, avg(gyro_yaw) AS gyro_yaw
  FROM {source} GROUP BY ALL
)"""


_BUCKETS = _buckets()


# Classified buckets (the 20-column table) as c.
def _classified(keys: str = "event_type, label", extra: str = "") -> str:
    return f"""
bl AS (
  SELECT *,
    lag(sec) OVER w AS prev_sec,
    lag(accel_x) OVER w AS last_accel_x, lag(accel_y) OVER w AS last_accel_y,
    lag(accel_z) OVER w AS last_accel_z
  FROM b WINDOW w AS (PARTITION BY {keys} ORDER BY sec)
),
sigma AS (SELECT coalesce(stddev_samp(gyro_yaw), 0.0) AS sigma FROM b),
bj AS (
  SELECT *,
    CASE WHEN last_accel_x IS NULL THEN 0.0 ELSE (accel_x - last_accel_x) / (sec - prev_sec) END AS jerk_x,
    CASE WHEN last_accel_y IS NULL THEN 0.0 ELSE (accel_y - last_accel_y) / (sec - prev_sec) END AS jerk_y,
    CASE WHEN last_accel_z IS NULL THEN 0.0 ELSE (accel_z - last_accel_z) / (sec - prev_sec) END AS jerk_z
  FROM bl
),
c AS (
  SELECT {extra}to_timestamp(sec) AS date_timestamp, event_type, label,
    accel_x, accel_y, accel_z, gyro_roll, gyro_pitch, gyro_yaw,
    coalesce(prev_sec, 0)::BIGINT AS last_timestamp, last_accel_x, last_accel_y, last_accel_z,
    jerk_x, jerk_y, jerk_z,
    CASE WHEN jerk_x > 0 THEN 1 ELSE 0 END::INTEGER AS is_accelerating,
    CASE WHEN jerk_x < 0 THEN 1 ELSE 0 END::INTEGER AS is_breaking,
    CASE WHEN gyro_yaw <= -sigma THEN 1 ELSE 0 END::INTEGER AS is_turning_left,
    CASE WHEN gyro_yaw >= sigma THEN 1 ELSE 0 END::INTEGER AS is_turning_right
  FROM bj, sigma
)"""


_CLASSIFIED = _classified()


def _display(micros: str) -> str:
    return f"strftime(make_timestamp(({micros} // 1000000) * 1000000), '%Y-%m-%d %H:%M:%S') || '.000'"


def _max_jerk(axis: str) -> str:
    return f"""WITH {_SAMPLES}, {_JERK}
SELECT event_type, label, {_display('"timestamp"')} AS "timestamp", jerk_{axis}
FROM j WHERE jerk_{axis} IS NOT NULL
ORDER BY jerk_{axis} DESC, event_type, label, "timestamp" LIMIT 1"""


MAX_JERK_X = _max_jerk("x")
MAX_JERK_Y = _max_jerk("y")
MAX_JERK_Z = _max_jerk("z")

MEAN_ACCELERATION = f"""WITH {_SAMPLES}
SELECT event_type, label, avg(accel_x) AS avg_accel_x, avg(accel_y) AS avg_accel_y,
  avg(accel_z) AS avg_accel_z
FROM s GROUP BY 1, 2 ORDER BY 1, 2"""

SAMPLE_JERK = f"""WITH {_SAMPLES}, {_JERK}
SELECT event_type, label, "timestamp", {_CH}, last_accel_x, last_accel_y, last_accel_z,
  last_timestamp, jerk_x, jerk_y, jerk_z
FROM j"""

RESAMPLE_SECONDS = f"""WITH {_SAMPLES}, {_BUCKETS}
SELECT to_timestamp(sec) AS date_timestamp, event_type, label, {_CH} FROM b"""

CLASSIFY_MANOEUVRES = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT * FROM c"""

BUCKET_JERK = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT date_timestamp, event_type, label, accel_x, accel_y, accel_z, last_timestamp,
  last_accel_x, last_accel_y, last_accel_z, jerk_x, jerk_y, jerk_z FROM c"""

YAW_THRESHOLD = f"""WITH {_SAMPLES}, {_BUCKETS}
SELECT coalesce(stddev_samp(gyro_yaw), 0.0) AS sigma, count(gyro_yaw) AS buckets FROM b"""


_STD = "',timestamp,accel_x,accel_y,accel_z,gyro_roll,gyro_pitch,gyro_yaw,label'"
_NAME = "regexp_extract({p}, '([^/]*)$', 1)"
# Leading and trailing white space, Unicode spaces included.
_STRIP = "regexp_replace({x}, '^[\\s\\x0b\\x{{85}}\\p{{Z}}]+|[\\s\\x0b\\x{{85}}\\p{{Z}}]+$', '', 'g')"
_VEHICLE = (
    "CASE WHEN regexp_matches(source_file, '(^|/)veh-') "
    "THEN regexp_extract(source_file, '(?:^|/)(veh-[^/]*)', 1) END"
)

# Per checksum: the first upload by arrival (ties by path) and the group size.
_FIRSTS = """
r AS (
  SELECT file_path, checksum, arrived_at,
    first_value(file_path) OVER (PARTITION BY checksum ORDER BY arrived_at, file_path) AS original_path,
    count(*) OVER (PARTITION BY checksum) AS copies
  FROM recordings
)"""

_ROWS_PER_FILE = "cnt AS (SELECT source_file, count(*) AS rows FROM sensor_samples GROUP BY 1)"

# Valid annotations with normalised manoeuvre and event type.
_ANNOTATIONS = f"""
a AS (
  SELECT annotation_id, file_path, start_us, end_us, {_event_type('file_path')} AS event_type,
    lower({_STRIP.format(x='manoeuvre')}) AS manoeuvre
  FROM annotations WHERE end_us IS NOT NULL AND end_us >= start_us
)"""

EVENT_TYPE_FROM_PATH = f"SELECT file_path, {_event_type('file_path')} AS event_type FROM recordings"

VALIDATE_RECORDING_FILES = f"""WITH {_FIRSTS}, {_ROWS_PER_FILE}
SELECT r.file_path,
  CASE WHEN NOT suffix({_NAME.format(p='r.file_path')}, '.csv') THEN 'not_csv'
       WHEN cnt.rows IS NULL THEN 'empty'
       WHEN r.original_path <> r.file_path THEN 'repeat_upload'
       WHEN rec.header_line <> {_STD} THEN 'header_by_name_only'
       ELSE 'ok' END AS status,
  coalesce(cnt.rows, 0)::BIGINT AS rows,
  {_event_type('r.file_path')} AS event_type
FROM r JOIN recordings rec ON rec.file_path = r.file_path
LEFT JOIN cnt ON cnt.source_file = r.file_path"""

DETECT_DUPLICATE_UPLOADS = f"""WITH {_FIRSTS}
SELECT file_path, original_path, copies::BIGINT AS copies FROM r
WHERE copies >= 2 AND file_path <> original_path"""

DEDUPE_SAMPLES = f"""WITH {_FIRSTS}
SELECT DISTINCT source_file, row_index, "timestamp", label, {_CH} FROM sensor_samples
WHERE source_file NOT IN (SELECT file_path FROM r WHERE copies >= 2 AND file_path <> original_path)"""

HEADER_LAYOUT_REPORT = f"""WITH {_ROWS_PER_FILE}
SELECT header_line, count(*) AS files, coalesce(sum(rows), 0)::BIGINT AS rows,
  header_line = {_STD} AS standard, len(string_split(header_line, ','))::INTEGER AS column_count
FROM recordings LEFT JOIN cnt ON file_path = source_file GROUP BY header_line"""

APPLY_TYPE_OVERRIDES = f"""WITH {_ROWS_PER_FILE},
n AS (SELECT source_file, rows, {_NAME.format(p='source_file')} AS file_name FROM cnt)
SELECT n.source_file, n.file_name,
  regexp_extract(n.file_name, '^(.*)_[^_]*$', 1) AS name_type,
  coalesce(o.event_type, regexp_extract(n.file_name, '^(.*)_[^_]*$', 1)) AS event_type,
  o.event_type IS NOT NULL AS overridden, n.rows::BIGINT AS rows
FROM n LEFT JOIN type_overrides o ON o.file_name = n.file_name"""

TYPE_OVERRIDE_CONFLICTS = f"""WITH m AS (
  SELECT {_NAME.format(p='file_path')} AS file_name, count(*) AS matches FROM recordings
  WHERE contains(file_path, '/') GROUP BY 1
)
SELECT o.file_name, regexp_extract(o.file_name, '^(.*)_[^_]*$', 1) AS name_type, o.event_type,
  CASE WHEN m.matches IS NULL THEN 'unmatched'
       WHEN o.event_type = regexp_extract(o.file_name, '^(.*)_[^_]*$', 1) THEN 'same'
       ELSE 'changed' END AS status,
  coalesce(m.matches, 0)::BIGINT AS matches
FROM type_overrides o LEFT JOIN m ON m.file_name = o.file_name"""

LATE_ARRIVAL_REPORT = """WITH l AS (
  SELECT source_file, max("timestamp") AS last_sample FROM sensor_samples
  WHERE "timestamp" IS NOT NULL GROUP BY 1
)
SELECT file_path, arrived_at, last_sample, (epoch_us(arrived_at) - last_sample) / 1e6 AS delay_s,
  (epoch_us(arrived_at) - last_sample) / 1e6 > 86400 AS late
FROM recordings JOIN l ON file_path = source_file"""

LATE_FILE_IMPACT = f"""WITH {_SAMPLES},
p AS (SELECT DISTINCT source_file, event_type, label, "timestamp" // 1000000 AS sec FROM s),
t AS (SELECT p.*, r.arrived_at, r.file_path FROM p JOIN recordings r ON r.file_path = p.source_file),
m AS (SELECT *, row_number() OVER (PARTITION BY event_type, label, sec ORDER BY arrived_at, file_path) AS k FROM t)
SELECT file_path, arrived_at, count(*) FILTER (WHERE k > 1) AS revised_buckets,
  count(*) FILTER (WHERE k = 1) AS new_buckets
FROM m GROUP BY 1, 2"""

_NULL_CHANNELS = " + ".join(f"({c} IS NULL)::INTEGER" for c in _CH.split(", "))

QUARANTINE_BAD_SAMPLES = f"""SELECT source_file, row_index, "timestamp", label,
  CASE WHEN "timestamp" IS NULL THEN 'timestamp' WHEN label IS NULL THEN 'label' ELSE 'channel' END AS reason,
  ({_NULL_CHANNELS})::INTEGER AS null_channels
FROM sensor_samples
WHERE "timestamp" IS NULL OR label IS NULL OR ({_NULL_CHANNELS}) > 0"""

LABEL_TEXT_REPORT = f"""SELECT * FROM (
  SELECT label, {_STRIP.format(x='label')} AS trimmed,
    CASE WHEN label IS NULL THEN 'null'
         WHEN {_STRIP.format(x='label')} <> label THEN 'whitespace'
         WHEN length(label) > 50 THEN 'too_long' END AS problem,
    count(*) AS rows, count(DISTINCT source_file) AS files
  FROM sensor_samples GROUP BY label
) WHERE problem IS NOT NULL"""

PER_RECORDING_SUMMARY = f"""WITH d AS (
  SELECT source_file, row_index, "timestamp", label, {_CH}, count(*) AS n FROM sensor_samples GROUP BY ALL
)
SELECT source_file, {_event_type('source_file')} AS event_type, sum(n)::BIGINT AS rows,
  coalesce(sum(n) FILTER (WHERE "timestamp" IS NOT NULL AND label IS NOT NULL), 0)::BIGINT AS samples,
  min("timestamp") AS first_sample, max("timestamp") AS last_sample,
  coalesce(sum(n) FILTER (WHERE "timestamp" IS NULL OR label IS NULL OR ({_NULL_CHANNELS}) > 0), 0)::BIGINT
    AS null_rows,
  (sum(n) - count(*))::BIGINT AS repeated_rows, count(DISTINCT label) AS labels
FROM d GROUP BY source_file"""

SAMPLE_RATE_PROFILE = f"""WITH {_SAMPLES},
t AS (SELECT DISTINCT source_file, "timestamp" FROM s),
d AS (SELECT source_file, "timestamp" - lag("timestamp") OVER (PARTITION BY source_file ORDER BY "timestamp") AS step FROM t),
c AS (SELECT source_file, step, count(*) AS n FROM d WHERE step IS NOT NULL GROUP BY 1, 2),
m AS (SELECT source_file, step AS interval_us FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, step) AS rk FROM c) WHERE rk = 1)
SELECT c.source_file, {_event_type('c.source_file')} AS event_type, m.interval_us::BIGINT AS interval_us,
  sum(n)::BIGINT AS steps,
  coalesce(sum(n) FILTER (WHERE abs(step - m.interval_us) * 10 > m.interval_us), 0)::BIGINT AS irregular,
  max(step)::BIGINT AS max_gap_us
FROM c JOIN m USING (source_file) GROUP BY c.source_file, m.interval_us"""

CHECK_RESULT_CONTRACT = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED},
allrows AS (
  SELECT date_timestamp, event_type, label FROM bucket_history
  UNION ALL SELECT date_timestamp, event_type, label FROM c
),
k AS (SELECT date_timestamp, event_type, label, count(*) AS n FROM allrows GROUP BY ALL)
SELECT date_timestamp, event_type, label, 'duplicate_key' AS problem, n AS count FROM k WHERE n > 1
UNION ALL SELECT date_timestamp, event_type, label, 'event_type_too_long', n FROM k WHERE length(event_type) > 255
UNION ALL SELECT date_timestamp, event_type, label, 'label_too_long', n FROM k WHERE length(label) > 50
UNION ALL SELECT date_timestamp, event_type, label, 'null_key', n FROM k
  WHERE date_timestamp IS NULL OR event_type IS NULL OR label IS NULL"""


def _differs(col: str, double: bool) -> str:
    s, n = f"s.{col}", f"n.{col}"
    if not double:
        return f"(CASE WHEN {s} IS NOT DISTINCT FROM {n} THEN 0 ELSE 1 END)"
    return (
        f"(CASE WHEN {s} IS NULL AND {n} IS NULL THEN 0 WHEN {s} IS NULL OR {n} IS NULL THEN 1 "
        f"WHEN abs({s} - {n}) <= 1e-9 * greatest(abs({s}), abs({n})) THEN 0 ELSE 1 END)"
    )


_VALUE_COLUMNS = [
    ("accel_x", True), ("accel_y", True), ("accel_z", True), ("gyro_roll", True),
    ("gyro_pitch", True), ("gyro_yaw", True), ("last_timestamp", False), ("last_accel_x", True),
    ("last_accel_y", True), ("last_accel_z", True), ("jerk_x", True), ("jerk_y", True),
    ("jerk_z", True), ("is_accelerating", False), ("is_breaking", False),
    ("is_turning_left", False), ("is_turning_right", False),
]
_DIFF_COUNT = " + ".join(_differs(c, d) for c, d in _VALUE_COLUMNS)

COMPARE_STORED_BUCKETS = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT coalesce(s.date_timestamp, n.date_timestamp) AS date_timestamp,
  coalesce(s.event_type, n.event_type) AS event_type, coalesce(s.label, n.label) AS label,
  CASE WHEN n.date_timestamp IS NULL THEN 'only_stored' WHEN s.date_timestamp IS NULL THEN 'only_fresh'
       WHEN ({_DIFF_COUNT}) = 0 THEN 'same' ELSE 'differs' END AS status,
  CASE WHEN n.date_timestamp IS NOT NULL AND s.date_timestamp IS NOT NULL
       THEN ({_DIFF_COUNT})::INTEGER END AS differing_columns
FROM bucket_history s FULL OUTER JOIN c n
  ON s.date_timestamp = n.date_timestamp AND s.event_type = n.event_type AND s.label = n.label"""

VEHICLE_ACTIVITY = f"""WITH {_SAMPLES}
SELECT {_VEHICLE} AS vehicle, count(DISTINCT source_file) AS files, count(*) AS samples,
  count(DISTINCT event_type) AS event_types, min("timestamp") AS first_sample, max("timestamp") AS last_sample
FROM s GROUP BY 1"""

EVENT_TYPE_CATALOG = f"""WITH {_SAMPLES}
SELECT event_type, count(DISTINCT source_file) AS files, count(*) AS samples,
  count(DISTINCT label) AS labels, min("timestamp") AS first_sample, max("timestamp") AS last_sample
FROM s GROUP BY 1"""

SERIES_OVERLAP_REPORT = f"""WITH {_SAMPLES},
f AS (SELECT source_file, event_type, min("timestamp") AS first, max("timestamp") AS last FROM s GROUP BY 1, 2)
SELECT x.source_file AS file_a, y.source_file AS file_b, x.event_type,
  least(x.last, y.last) - greatest(x.first, y.first) AS overlap_us
FROM f x JOIN f y ON x.event_type = y.event_type AND x.source_file < y.source_file
  AND greatest(x.first, y.first) <= least(x.last, y.last)"""

ANNOTATE_BUCKETS = f"""WITH {_SAMPLES}, {_ANNOTATIONS},
bk AS (SELECT DISTINCT event_type, label, "timestamp" // 1000000 AS sec FROM s)
SELECT a.annotation_id, to_timestamp(bk.sec) AS date_timestamp, bk.event_type, bk.label, a.manoeuvre
FROM a JOIN bk ON a.event_type = bk.event_type
  AND bk.sec * 1000000 <= a.end_us AND a.start_us < bk.sec * 1000000 + 1000000"""

ANNOTATION_CONFLICTS = f"""WITH {_ANNOTATIONS}
SELECT x.file_path, x.annotation_id AS annotation_id_a, y.annotation_id AS annotation_id_b,
  x.manoeuvre AS manoeuvre_a, y.manoeuvre AS manoeuvre_b,
  least(x.end_us, y.end_us) - greatest(x.start_us, y.start_us) AS overlap_us
FROM a x JOIN a y ON x.file_path = y.file_path AND x.annotation_id < y.annotation_id
  AND greatest(x.start_us, y.start_us) <= least(x.end_us, y.end_us) AND x.manoeuvre <> y.manoeuvre"""


def _agreement_class(cls: str, flag: str) -> str:
    return (
        f"SELECT '{cls}' AS manoeuvre, count(*) FILTER (WHERE truth = '{cls}' AND {flag} = 1) AS tp, "
        f"count(*) FILTER (WHERE truth <> '{cls}' AND {flag} = 1) AS fp, "
        f"count(*) FILTER (WHERE truth = '{cls}' AND {flag} = 0) AS fn FROM jt"
    )


RULE_VS_ANNOTATION_AGREEMENT = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}, {_ANNOTATIONS},
pairs AS (
  SELECT c.date_timestamp, c.event_type, c.label, a.manoeuvre FROM a JOIN c ON a.event_type = c.event_type
    AND epoch_us(c.date_timestamp) <= a.end_us AND a.start_us < epoch_us(c.date_timestamp) + 1000000
),
truth AS (
  SELECT date_timestamp, event_type, label, min(manoeuvre) AS truth FROM pairs
  GROUP BY ALL HAVING min(manoeuvre) = max(manoeuvre)
),
jt AS (SELECT t.truth, c.* FROM truth t JOIN c USING (date_timestamp, event_type, label)),
k AS (
  {_agreement_class('accelerating', 'is_accelerating')}
  UNION ALL {_agreement_class('braking', 'is_breaking')}
  UNION ALL {_agreement_class('left_turn', 'is_turning_left')}
  UNION ALL {_agreement_class('right_turn', 'is_turning_right')}
)
SELECT manoeuvre, tp, fp, fn, tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall FROM k"""


def _peaks(axis: str) -> str:
    return f"SELECT event_type, label, '{axis}' AS axis, \"timestamp\", jerk_{axis} AS jerk FROM j"


MAX_JERK_PER_SERIES = f"""WITH {_SAMPLES}, {_JERK},
r AS ({_peaks('x')} UNION ALL {_peaks('y')} UNION ALL {_peaks('z')}),
best AS (SELECT *, row_number() OVER (PARTITION BY event_type, label, axis ORDER BY jerk DESC NULLS LAST, "timestamp") AS rk FROM r)
SELECT event_type, label, axis, CASE WHEN jerk IS NOT NULL THEN "timestamp" END AS peak_time, jerk AS peak_jerk
FROM best WHERE rk = 1"""

TOP_JERK_SAMPLES = f"""WITH {_SAMPLES}, {_JERK}
SELECT (row_number() OVER (ORDER BY jerk_x DESC, event_type, label, "timestamp"))::INTEGER AS rank,
  event_type, label, "timestamp", jerk_x
FROM j WHERE jerk_x IS NOT NULL ORDER BY rank LIMIT 100"""


def _describe(source: str, column: str, text: bool = False, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    q = f'"{column}"'
    null_d, null_t = "NULL::DOUBLE", "NULL::VARCHAR"
    if text:
        stats = [
            ("count", f"count({q})::DOUBLE", null_t), ("mean", null_d, null_t), ("stddev", null_d, null_t),
            ("min", null_d, f"min({q})"), ("max", null_d, f"max({q})"),
        ]
    else:
        x = f"{q}::DOUBLE"
        stats = [
            ("count", f"count({q})::DOUBLE", null_t), ("mean", f"avg({x})", null_t),
            ("stddev", f"stddev_samp({x})", null_t), ("min", f"min({x})", null_t), ("max", f"max({x})", null_t),
        ]
    return " UNION ALL ".join(
        f"SELECT {k}'{column}' AS column_name, '{st}' AS statistic, {v} AS value, {t} AS text_value"
        + ("" if v == null_d and t == null_t and not keys else f" FROM {source}{group}")
        for st, v, t in stats
    )


_ALL_LINES = f"""t AS (SELECT {_event_type('source_file')} AS event_type, label, "timestamp", {_CH} FROM sensor_samples)"""

DESCRIBE_SAMPLES = f"""WITH {_ALL_LINES}
""" + " UNION ALL ".join(
    [_describe("t", "event_type", True), _describe("t", "label", True)]
    + [_describe("t", c) for c in ["timestamp", *_CH.split(", ")]]
)


def _wide(source: str, column: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    return (
        f"SELECT {k}'{column}' AS column_name, count({column}) AS count, avg({column}) AS mean, "
        f"stddev_samp({column}) AS stddev, min({column}) AS min, max({column}) AS max FROM {source}{group}"
    )


DESCRIBE_JERK = f"""WITH {_SAMPLES}, {_JERK}
{_wide('j', 'jerk_x')} UNION ALL {_wide('j', 'jerk_y')} UNION ALL {_wide('j', 'jerk_z')}"""

DESCRIBE_GYRO_BY_TYPE = f"""WITH {_SAMPLES}, {_BUCKETS}
{_wide('b', 'gyro_roll', 'event_type')} UNION ALL {_wide('b', 'gyro_pitch', 'event_type')}
UNION ALL {_wide('b', 'gyro_yaw', 'event_type')}"""

ACTIVITY_SPAN = f"""SELECT {_display('min("timestamp")')} AS min_timestamp, {_display('max("timestamp")')} AS max_timestamp
FROM sensor_samples WHERE "timestamp" IS NOT NULL"""

COUNT_ROWS = """SELECT 'sensor_samples' AS table_name, count(*) AS rows FROM sensor_samples
UNION ALL SELECT 'samples', count(*) FROM sensor_samples WHERE "timestamp" IS NOT NULL AND label IS NOT NULL
UNION ALL SELECT 'bucket_history', count(*) FROM bucket_history"""

PREVIEW_SAMPLES = f"""WITH {_SAMPLES}
SELECT event_type, label, "timestamp", {_CH} FROM s
ORDER BY event_type NULLS FIRST, label NULLS FIRST, "timestamp" NULLS FIRST, accel_x NULLS FIRST,
  accel_y NULLS FIRST, accel_z NULLS FIRST, gyro_roll NULLS FIRST, gyro_pitch NULLS FIRST, gyro_yaw NULLS FIRST
LIMIT 20"""

# Default slice: 2026-03-10 08:00:00 to 09:00:00 UTC, in epoch microseconds.
_SLICE_LO, _SLICE_HI = 1773129600000000, 1773133200000000

JERK_TIME_SLICE = f"""WITH {_SAMPLES}, {_JERK}
SELECT {_display('"timestamp"')} AS "timestamp", event_type, label, jerk_x, jerk_y, jerk_z FROM j
WHERE "timestamp" BETWEEN {_SLICE_LO} AND {_SLICE_HI} ORDER BY j."timestamp", event_type, label"""

FILTER_EVENT_TYPE = f"""SELECT * FROM (
  SELECT {_event_type('source_file')} AS event_type, label, "timestamp", {_CH}, row_index FROM sensor_samples
) WHERE event_type IN ('highway_cruise')"""

RESAMPLE_WINDOW_WIDTH = f"""WITH {_SAMPLES}
SELECT to_timestamp((("timestamp" // 1000000) // 10) * 10) AS window_start, event_type, label,
  count(*) AS samples, avg(accel_x) AS accel_x, avg(accel_y) AS accel_y, avg(accel_z) AS accel_z,
  avg(gyro_roll) AS gyro_roll, avg(gyro_pitch) AS gyro_pitch, avg(gyro_yaw) AS gyro_yaw
FROM s GROUP BY 1, 2, 3"""

TURN_FLAGS_FIXED_THRESHOLD = f"""WITH {_SAMPLES}, {_BUCKETS}
SELECT to_timestamp(sec) AS date_timestamp, event_type, label, gyro_yaw,
  CASE WHEN gyro_yaw <= -0.05 THEN 1 ELSE 0 END::INTEGER AS is_turning_left,
  CASE WHEN gyro_yaw >= 0.05 THEN 1 ELSE 0 END::INTEGER AS is_turning_right
FROM b"""

SAMPLING_GAPS = f"""WITH {_SAMPLES}, {_BUCKETS},
g AS (SELECT *, lag(sec) OVER (PARTITION BY event_type, label ORDER BY sec) AS prev FROM b)
SELECT to_timestamp(sec) AS date_timestamp, event_type, label, to_timestamp(prev) AS previous_bucket,
  (sec - prev)::BIGINT AS gap_seconds
FROM g WHERE prev IS NOT NULL AND sec - prev > 1"""

_SAMPLES_WITH_VEHICLE = f"""
sv AS (SELECT {_VEHICLE} AS vehicle, * FROM s)"""

CLASSIFY_BY_VEHICLE = f"""WITH {_SAMPLES}, {_SAMPLES_WITH_VEHICLE}, {_buckets('vehicle, event_type, label', 'sv')},
{_classified('vehicle, event_type, label', 'vehicle, ')}
SELECT * FROM c"""

HOURLY_MANOEUVRE_COUNTS = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT to_timestamp((epoch(date_timestamp)::BIGINT // 3600) * 3600) AS hour, event_type, label,
  count(*) AS buckets, sum(is_accelerating)::BIGINT AS accelerating, sum(is_breaking)::BIGINT AS braking,
  sum(is_turning_left)::BIGINT AS turning_left, sum(is_turning_right)::BIGINT AS turning_right
FROM c GROUP BY 1, 2, 3"""

FLAG_SHARE_PER_SERIES = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT event_type, label, count(*) AS buckets, avg(is_accelerating) AS share_accelerating,
  avg(is_breaking) AS share_braking, avg(is_turning_left) AS share_left, avg(is_turning_right) AS share_right
FROM c GROUP BY 1, 2"""


def _kind(kind: str, flag: str) -> str:
    return f"SELECT event_type, label, epoch(date_timestamp)::BIGINT AS sec, '{kind}' AS kind, {flag} AS flag FROM c"


MANOEUVRE_EPISODES = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED},
k AS ({_kind('accelerating', 'is_accelerating')} UNION ALL {_kind('braking', 'is_breaking')}
  UNION ALL {_kind('turning_left', 'is_turning_left')} UNION ALL {_kind('turning_right', 'is_turning_right')}),
f AS (SELECT *, sec - row_number() OVER (PARTITION BY event_type, label, kind ORDER BY sec) AS grp FROM k WHERE flag = 1)
SELECT event_type, label, kind, to_timestamp(min(sec)) AS start, to_timestamp(max(sec) + 1) AS "end",
  count(*) AS buckets
FROM f GROUP BY event_type, label, kind, grp"""



EXPORT_UNIFIED_CSV = f"""SELECT row_index AS c0, {_event_type('source_file')} AS event_type, label, "timestamp", {_CH}
FROM sensor_samples"""

WRITE_CLASSIFIED_BY_DAY = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT *, (date_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM c"""

# The stored table after merging a fresh classification on the key.
UPSERTED_CLASSIFICATION = f"""WITH {_SAMPLES}, {_BUCKETS}, {_CLASSIFIED}
SELECT date_timestamp, event_type, label, accel_x, accel_y, accel_z, gyro_roll, gyro_pitch, gyro_yaw,
  last_timestamp, last_accel_x, last_accel_y, last_accel_z, jerk_x, jerk_y, jerk_z,
  is_accelerating, is_breaking, is_turning_left, is_turning_right
FROM bucket_history h
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.date_timestamp = h.date_timestamp
  AND c.event_type = h.event_type AND c.label = h.label)
UNION ALL SELECT * FROM c"""


PROJECT_SAMPLES = f"""WITH {_SAMPLES}
SELECT event_type, label, "timestamp", {_CH} FROM s"""

TAG_EVENT_TYPE = f"""SELECT x.source_file, x.row_index,
  coalesce(o.event_type, {_event_type('x.source_file')}) AS event_type, x.label, x."timestamp", {', '.join('x.' + c for c in _CH.split(', '))}
FROM sensor_samples x LEFT JOIN type_overrides o ON o.file_name = {_NAME.format(p='x.source_file')}"""

JERK_PER_RECORDING = f"""WITH {_SAMPLES},
lagged AS (
  SELECT *,
    lag(accel_x) OVER w AS last_accel_x, lag(accel_y) OVER w AS last_accel_y,
    lag(accel_z) OVER w AS last_accel_z, lag("timestamp") OVER w AS last_timestamp
  FROM s
  WINDOW w AS (PARTITION BY source_file, event_type, label ORDER BY "timestamp" ASC NULLS FIRST,
    accel_x ASC NULLS FIRST, accel_y ASC NULLS FIRST, accel_z ASC NULLS FIRST,
    gyro_roll ASC NULLS FIRST, gyro_pitch ASC NULLS FIRST, gyro_yaw ASC NULLS FIRST)
)
SELECT source_file, event_type, label, "timestamp", {_CH}, last_accel_x, last_accel_y, last_accel_z, last_timestamp,
  CASE WHEN last_accel_x IS NULL OR last_timestamp IS NULL THEN 0.0
    ELSE (accel_x - last_accel_x) / NULLIF("timestamp" - last_timestamp, 0) END AS jerk_x,
  CASE WHEN last_accel_y IS NULL OR last_timestamp IS NULL THEN 0.0
    ELSE (accel_y - last_accel_y) / NULLIF("timestamp" - last_timestamp, 0) END AS jerk_y,
  CASE WHEN last_accel_z IS NULL OR last_timestamp IS NULL THEN 0.0
    ELSE (accel_z - last_accel_z) / NULLIF("timestamp" - last_timestamp, 0) END AS jerk_z
FROM lagged"""

_BY_VEHICLE = f"""{_SAMPLES}, {_SAMPLES_WITH_VEHICLE}, {_buckets('vehicle, event_type, label', 'sv')}"""

VEHICLE_TRIPS = f"""WITH {_BY_VEHICLE}, {_classified('vehicle, event_type, label', 'vehicle, ')},
secs AS (
  SELECT vehicle, epoch(date_timestamp)::BIGINT AS sec, max(is_accelerating) AS a, max(is_breaking) AS b,
    max(is_turning_left) AS l, max(is_turning_right) AS r, max(jerk_x) AS hi, min(jerk_x) AS lo
  FROM c GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY vehicle ORDER BY sec) <= 600 THEN 0 ELSE 1 END AS new FROM secs
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY vehicle ORDER BY sec) AS trip FROM marked),
files AS (
  SELECT n.vehicle, trip, count(DISTINCT source_file) AS recordings
  FROM numbered n JOIN (SELECT DISTINCT vehicle, source_file, "timestamp" // 1000000 AS sec FROM sv) f
    ON f.vehicle IS NOT DISTINCT FROM n.vehicle AND f.sec = n.sec
  GROUP BY ALL
),
trips AS (
  SELECT vehicle, trip, to_timestamp(min(sec)) AS trip_start, to_timestamp(max(sec) + 1) AS trip_end, count(*) AS active_seconds,
    sum(a)::BIGINT AS accelerating, sum(b)::BIGINT AS braking, sum(l)::BIGINT AS turning_left, sum(r)::BIGINT AS turning_right,
    max(hi) AS max_jerk_x, min(lo) AS min_jerk_x
  FROM numbered GROUP BY ALL
)
SELECT t.vehicle, trip_start, trip_end, active_seconds, recordings, accelerating, braking, turning_left, turning_right, max_jerk_x, min_jerk_x
FROM trips t JOIN files f ON f.vehicle IS NOT DISTINCT FROM t.vehicle AND f.trip = t.trip"""

SENSOR_MOUNTING_CHECK = f"""WITH {_BY_VEHICLE}
SELECT vehicle, count(*) AS buckets, avg(accel_x) AS mean_accel_x, avg(accel_y) AS mean_accel_y, avg(accel_z) AS mean_accel_z,
  corr(gyro_yaw, accel_y) AS yaw_lateral_correlation
FROM b GROUP BY vehicle"""

VIBRATION_SPECTRUM = f"""WITH w AS (
  SELECT source_file, "timestamp" // 1000000 AS sec, ("timestamp" % 1000000) / 1e6 AS s, accel_x, accel_y, accel_z,
    avg(accel_x) OVER w AS mx, avg(accel_y) OVER w AS my, avg(accel_z) OVER w AS mz
  FROM sensor_samples
  WHERE "timestamp" IS NOT NULL AND accel_x IS NOT NULL AND accel_y IS NOT NULL AND accel_z IS NOT NULL
  WINDOW w AS (PARTITION BY source_file, "timestamp" // 1000000)
),
p AS (
  SELECT source_file, sec, f::INTEGER AS frequency_hz, count(*) AS n,
    (sum((accel_x - mx) * cos(2 * pi() * f * s)) ** 2 + sum((accel_x - mx) * sin(2 * pi() * f * s)) ** 2) / count(*) ** 2 AS x,
    (sum((accel_y - my) * cos(2 * pi() * f * s)) ** 2 + sum((accel_y - my) * sin(2 * pi() * f * s)) ** 2) / count(*) ** 2 AS y,
    (sum((accel_z - mz) * cos(2 * pi() * f * s)) ** 2 + sum((accel_z - mz) * sin(2 * pi() * f * s)) ** 2) / count(*) ** 2 AS z
  FROM w, range(1, 11) AS r(f) GROUP BY source_file, sec, f
)
SELECT {_event_type('source_file')} AS event_type, frequency_hz, count(*) AS windows, avg(x) AS power_x, avg(y) AS power_y, avg(z) AS power_z
FROM p WHERE n >= 2 * frequency_hz GROUP BY ALL"""

# Statements that are building blocks for others rather than one query's result.
_NOT_QUERIES = {"UPSERTED_CLASSIFICATION"}


def by_name() -> dict[str, str]:
    """Query name -> specification SQL, for every query that has one."""
    return {
        name.lower(): text
        for name, text in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(text, str) and name not in _NOT_QUERIES
    }
