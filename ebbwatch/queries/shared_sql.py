"""Common table expressions and SQL fragments shared by the queries, in the DuckDB dialect."""

CHURN_PAGES = "('Cancellation Confirmation', 'Submit Downgrade')"
VALID_TIME = "ts BETWEEN 1000000000000 AND 9999999999999"

STORED_COLUMNS = """auth, gender, length, level, location, page, session_id, song, status, ts,
    user_agent, user_id"""
ACTION_COLUMNS = """saved_settings, num_songs, thumbs_up, num_advertisement, thumbs_down,
    playlist_added, friend_added, errors_pages"""
USER_FEATURE_COLUMNS = f"{ACTION_COLUMNS}, songs_persession"
FEATURE_COLUMNS = f"""gender_int, level_int, os_int, browser_int, day_of_week, hour,
    {USER_FEATURE_COLUMNS}"""
FEATURE_NAMES = str([name.strip() for name in FEATURE_COLUMNS.split(",")])
UNIT_COLUMNS = ", ".join(f"unit[{index + 1}] AS f_{index}" for index in range(15))

USER_KEY = r"""TRY_CAST(
    regexp_extract(user_id, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER)"""

QUALITY_STATUS = rf"""
    CASE WHEN user_id IS NULL OR regexp_full_match(user_id, '[\s\v]*') THEN 'no_user'
         WHEN {USER_KEY} IS NULL THEN 'bad_user'
         WHEN session_id IS NULL THEN 'no_session'
         WHEN ts IS NULL OR NOT {VALID_TIME} THEN 'bad_time'
         WHEN event_id > min(event_id) OVER (PARTITION BY {STORED_COLUMNS}) THEN 'repeat'
         ELSE 'ok' END"""

ACTION_COUNTS = """
    count(*) FILTER (page = 'Save Settings') AS saved_settings,
    count(*) FILTER (page = 'NextSong') AS num_songs,
    count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
    count(*) FILTER (page = 'Roll Advert') AS num_advertisement,
    count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
    count(*) FILTER (page = 'Add to Playlist') AS playlist_added,
    count(*) FILTER (page = 'Add Friend') AS friend_added,
    count(*) FILTER (page = 'Error') AS errors_pages,
    count(*) FILTER (page = 'NextSong')
        / nullif(count(DISTINCT [session_id]) FILTER (page = 'NextSong'), 0) AS songs_persession"""

_LINE_BREAKS = r"\n\r\x{85}\x{2028}\x{2029}"

# Computes all derived event columns. Expects an input relation named `stored`.
_PREPARED_EVENTS = rf"""
    SELECT * REPLACE (coalesce(gender, 'U') AS gender, {USER_KEY} AS user_id),
        coalesce(page IN {CHURN_PAGES}, false)::INTEGER AS churn,
        regexp_extract(user_agent, '\((\w+);?[\s\v]+', 1) AS os_raw,
        regexp_extract(user_agent,
            '[\s\v](\w+)/\d+[^{_LINE_BREAKS}]\d+"?(?:\r\n|[{_LINE_BREAKS}])?$', 1) AS browser_raw,
        coalesce(os_raw, 'Undefined') AS os,
        coalesce(nullif(browser_raw, ''), 'Undefined') AS browser,
        string_split(location, ',')[2] AS state,
        string_split(trim(state, ' '), '-')[1] AS state_code,
        CASE WHEN state_code IN string_split('CT MA ME NH NJ NY PA RI VT', ' ') THEN 'Northeast'
             WHEN state_code IN string_split('IA IL IN KS MI MN MO ND NE OH SD WI', ' ')
                THEN 'Midwest'
             WHEN state_code IN
                string_split('AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV', ' ') THEN 'South'
             WHEN state_code IN string_split('AK AZ CA CO HI ID MT NM NV OR UT WA WY', ' ')
                THEN 'West' END AS region,
        epoch_ms(CASE WHEN ts BETWEEN 0 AND 253402300799999 THEN ts END) AS moment,
        (dayofweek(moment) + 1)::INTEGER AS day_of_week,
        hour(moment)::INTEGER AS hour
    FROM stored"""

LOG_EVENTS = f"described AS (WITH stored AS (FROM activity_log) {_PREPARED_EVENTS})"

FEED_EVENTS = f"arrivals AS (WITH stored AS (SELECT DISTINCT * FROM activity_feed) {_PREPARED_EVENTS})"

TIMELINE = f"""{LOG_EVENTS},
timeline AS (
    SELECT *, moment::DATE AS event_date, date_trunc('week', moment)::DATE AS week_start
    FROM described WHERE user_id IS NOT NULL AND {VALID_TIME})"""

JSON_OBJECTS = """objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT' THEN line_text END AS doc
    FROM activity_lines)"""

_INTEGER_CHECKS = " AND ".join(
    f"""((doc ->> '{key}') IS NULL OR json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(doc ->> '{key}' AS BIGINT) IS NOT NULL)"""
    for key in ("sessionId", "status", "ts")
)

VALID_LINES = f"""{JSON_OBJECTS},
good_lines AS (
    SELECT line_id AS event_id, file_name, doc ->> 'auth' AS auth, doc ->> 'gender' AS gender,
        TRY_CAST(doc ->> 'length' AS DOUBLE) AS length, doc ->> 'level' AS level,
        doc ->> 'location' AS location, doc ->> 'page' AS page,
        TRY_CAST(doc ->> 'sessionId' AS BIGINT) AS session_id, doc ->> 'song' AS song,
        TRY_CAST(doc ->> 'status' AS BIGINT) AS status, TRY_CAST(doc ->> 'ts' AS BIGINT) AS ts,
        doc ->> 'userAgent' AS user_agent, doc ->> 'userId' AS user_id
    FROM objects
    WHERE doc IS NOT NULL AND {_INTEGER_CHECKS}
        AND ifnull(json_type(doc, 'length'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"""

LINE_EVENTS = (
    f"{VALID_LINES}, described AS (WITH stored AS (FROM good_lines) {_PREPARED_EVENTS})"
)

# The fragments below must come after `LOG_EVENTS` or `LINE_EVENTS` in a query.
OVERSAMPLED = """
imbalance AS (
    SELECT count(*) FILTER (churn = 0) AS n_majority, count(*) FILTER (churn = 1) AS n_minority,
        greatest(n_majority // nullif(n_minority, 0), 1) AS ratio
    FROM described),
oversampled AS (
    SELECT *, unnest(range(if(churn = 1, (SELECT ratio FROM imbalance), 1)))::INTEGER AS replica
    FROM described)"""

_INDEXES = ", ".join(
    f"""coalesce(
        (SELECT category_index FROM dictionaries WHERE field = '{field}' AND value = e.{field}),
        (SELECT count(*) FROM dictionaries WHERE field = '{field}')) AS {field}_int"""
    for field in ("gender", "level", "os", "browser")
)

# The six event-level features. Expects the events relation to be aliased as `e`.
EVENT_ENCODING = (
    f"{_INDEXES}, coalesce(day_of_week, 0) AS day_of_week, coalesce(hour, 0) AS hour"
)

MODEL_ROWS = f"""{OVERSAMPLED},
dictionaries AS (
    SELECT field, value, count(*) AS n,
        (row_number() OVER (PARTITION BY field ORDER BY n DESC, value) - 1)::DOUBLE
            AS category_index
    FROM (SELECT gender, level, os, browser FROM oversampled)
        UNPIVOT (value FOR field IN (gender, level, os, browser))
    GROUP BY field, value),
user_totals AS (
    SELECT user_id, count(*) AS n_rows, {ACTION_COUNTS}
    FROM oversampled WHERE user_id IS NOT NULL GROUP BY user_id),
engagement AS (SELECT * EXCLUDE (n_rows) REPLACE (n_rows AS num_songs) FROM user_totals),
engaged AS (SELECT user_id FROM user_totals WHERE least({ACTION_COLUMNS}) > 0),
attached AS (FROM oversampled JOIN engaged USING (user_id) JOIN engagement USING (user_id)),
model_rows AS (
    SELECT event_id, replica, user_id, churn::DOUBLE AS label, {EVENT_ENCODING},
        {USER_FEATURE_COLUMNS}
    FROM attached e),
vectors AS (
    SELECT *, list_transform(raw, lambda x: x / sqrt(list_dot_product(raw, raw))) AS unit,
        if(('0x' || md5('1234:' || event_id || ':' || replica)[:8])::BIGINT % 100 < 80,
            'train', 'test') AS part
    FROM (SELECT *, [{FEATURE_COLUMNS}]::DOUBLE[] AS raw FROM model_rows))"""
