"""Reference SQL, in DuckDB's dialect, for the batch jobs of ``feedmetrics.plans.catalog``.

Each constant states what one job returns, independently of Spark, over the
project's tables registered as views under their own names. The tests run both
and compare the results as bags. ``{now_day}`` stands for a SQL expression giving
the 'yyyy-MM-dd' text of the report time.
"""

from __future__ import annotations

_TEXT_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_INT_TYPES = "('BIGINT', 'UBIGINT')"

# Post payload fields: (name, kind), kind 'text', 'int' or 'time'.
_POST_FIELDS = (
    ("event_date", "time"),
    ("id", "text"),
    ("text", "text"),
    ("lang", "text"),
    ("userid", "text"),
    ("name", "text"),
    ("screenName", "text"),
    ("location", "text"),
    ("followersCount", "int"),
    ("retweetCount", "int"),
    ("favoriteCount", "int"),
    ("Zipcode", "text"),
    ("ZipCodeType", "text"),
    ("City", "text"),
    ("State", "text"),
)

# The payload when it is a JSON object, else NULL; DuckDB evaluates a CASE branch
# only for the rows that reach it, so invalid text never meets json_type.
_OBJECT = "CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END"

_ISO = r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?"


def _field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "int":
        return (
            f"CASE WHEN json_type(obj, {path}) IN {_INT_TYPES} "
            f"THEN TRY_CAST(json_extract(obj, {path}) AS INTEGER) END AS \"{name}\""
        )
    text = f"CASE WHEN json_type(obj, {path}) IN {_TEXT_TYPES} THEN json_extract_string(obj, {path}) END"
    if kind == "text":
        return f'{text} AS "{name}"'
    return (
        f"CASE WHEN regexp_full_match({text}, '{_ISO}') THEN timezone('UTC', TRY_CAST("
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {text} || 'T00:00:00Z' "
        f"WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {text} "
        f"ELSE {text} || 'Z' END AS TIMESTAMPTZ)) END AS \"{name}\""
    )


_PARSED_FIELDS = ",\n    ".join(_field(n, k) for n, k in _POST_FIELDS)
_POST_NAMES = ", ".join(f'"{n}"' for n, _ in _POST_FIELDS)

# Every distinct post message with its payload parsed into the 15 post fields.
_FLAT_POSTS_CTE = f"""
distinct_msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM post_messages
),
checked AS (
  SELECT *, {_OBJECT} AS obj FROM distinct_msgs
),
flat_posts AS (
  SELECT
    "timestamp" AS arrived,
    {_PARSED_FIELDS}
  FROM checked
),
posts AS (
  SELECT * FROM flat_posts WHERE lang IN ('en', 'fr')
),
buckets AS (
  SELECT id,
         strftime(event_date, '%Y-%m-%d') AS event_day,
         CASE WHEN event_date IS NOT NULL THEN
           lpad(CAST(hour(event_date) AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST((minute(event_date) // 15) * 15 AS VARCHAR), 2, '0') || ' - ' ||
           lpad(CAST(hour(event_date) AS VARCHAR), 2, '0') || ':' ||
           CAST((minute(event_date) // 15 + 1) * 15 AS VARCHAR)
         END AS quarter_hour,
         CASE WHEN retweetCount > 0 THEN 1 ELSE 0 END AS reposted,
         userid, event_date
  FROM posts
)"""

_PCT = "round(CAST(CAST({r} / {n} * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)::DOUBLE"


def _pct(r: str, n: str) -> str:
    return f"CASE WHEN {n} = 0 THEN NULL ELSE {_PCT.format(r=f'CAST({r} AS DOUBLE)', n=f'CAST({n} AS DOUBLE)')} END"


PARSE_POSTS_SQL = f"WITH {_FLAT_POSTS_CTE}\nSELECT {_POST_NAMES} FROM posts"

FLATTEN_STRUCT_SQL = f"WITH {_FLAT_POSTS_CTE}\nSELECT {_POST_NAMES} FROM flat_posts"

QUARTER_HOUR_BUCKETS_SQL = f"WITH {_FLAT_POSTS_CTE}\nSELECT id, event_day, quarter_hour, reposted FROM buckets"

_TOTALS_CTE = """
totals AS (
  SELECT event_day, quarter_hour, count(id) AS post_count, CAST(sum(reposted) AS BIGINT) AS reposted_count
  FROM buckets GROUP BY event_day, quarter_hour
)"""

ENGAGEMENT_BY_QUARTER_HOUR_SQL = f"""WITH {_FLAT_POSTS_CTE}, {_TOTALS_CTE}
SELECT coalesce(event_day, {{now_day}}) AS event_day, quarter_hour, post_count, reposted_count,
       {_pct('reposted_count', 'post_count')} AS repost_pct
FROM totals"""

ENGAGEMENT_PER_POST_SQL = f"""WITH {_FLAT_POSTS_CTE}, {_TOTALS_CTE}
SELECT coalesce(b.event_day, {{now_day}}) AS event_day, b.quarter_hour, t.post_count, t.reposted_count,
       {_pct('t.reposted_count', 't.post_count')} AS repost_pct
FROM buckets b JOIN totals t
  ON b.event_day IS NOT DISTINCT FROM t.event_day AND b.quarter_hour IS NOT DISTINCT FROM t.quarter_hour"""

WINDOW_COUNT_SQL = f"""WITH {_FLAT_POSTS_CTE}
SELECT id, event_day, quarter_hour, count(id) OVER (PARTITION BY event_day, quarter_hour) AS post_count
FROM buckets"""

WINDOW_SUM_SQL = f"""WITH {_FLAT_POSTS_CTE}
SELECT id, event_day, quarter_hour,
       CAST(sum(reposted) OVER (PARTITION BY event_day, quarter_hour) AS BIGINT) AS reposted_count
FROM buckets"""

SORT_ROWS_SQL = f"""WITH {_FLAT_POSTS_CTE}, {_TOTALS_CTE},
figures AS (
  SELECT coalesce(event_day, {{now_day}}) AS event_day, quarter_hour, post_count, reposted_count,
         {_pct('reposted_count', 'post_count')} AS repost_pct
  FROM totals
)
SELECT row_number() OVER (ORDER BY quarter_hour ASC NULLS FIRST, event_day ASC) AS position, *
FROM figures"""

ENGAGEMENT_BY_HOUR_SQL = f"""WITH {_FLAT_POSTS_CTE}, {_TOTALS_CTE},
hourly AS (
  SELECT coalesce(event_day, {{now_day}}) AS event_day, substr(quarter_hour, 1, 2) AS hour,
         CAST(sum(post_count) AS BIGINT) AS post_count, CAST(sum(reposted_count) AS BIGINT) AS reposted_count
  FROM totals GROUP BY 1, 2
)
SELECT event_day, hour, post_count, reposted_count, {_pct('reposted_count', 'post_count')} AS repost_pct
FROM hourly"""

ENGAGEMENT_LATENESS_SQL = f"""WITH {_FLAT_POSTS_CTE},
delays AS (
  SELECT event_date, epoch_us(arrived) - epoch_us(event_date) AS delay_us
  FROM posts WHERE event_date IS NOT NULL
)
SELECT strftime(event_date, '%Y-%m-%d') AS event_day, count(*) AS posts,
       count(*) FILTER (WHERE delay_us > 900000000) AS late_posts,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY 1"""

DISTINCT_POSTERS_EXACT_SQL = f"""WITH {_FLAT_POSTS_CTE}
SELECT event_day, quarter_hour, count(DISTINCT userid) AS poster_estimate
FROM buckets WHERE event_date IS NOT NULL GROUP BY event_day, quarter_hour"""

_POSTAL_CTE = f"""
distinct_postal AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM postal_messages
),
postal_checked AS (
  SELECT *, {_OBJECT} AS obj FROM distinct_postal
),
postal AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_type(obj, '$.Zipcode') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.Zipcode') AS INTEGER) END AS "Zipcode",
    CASE WHEN json_type(obj, '$.ZipCodeType') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(obj, '$.ZipCodeType') END AS "ZipCodeType",
    CASE WHEN json_type(obj, '$.City') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(obj, '$.City') END AS "City",
    CASE WHEN json_type(obj, '$.State') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(obj, '$.State') END AS "State"
  FROM postal_checked
)"""

JSON_PARSE_SQL = f"WITH {_POSTAL_CTE}\nSELECT * FROM postal"

POSTAL_EVENTS_SQL = f"WITH {_POSTAL_CTE}\nSELECT \"Zipcode\" FROM postal"

MESSAGE_VALUES_SQL = """SELECT value FROM (SELECT DISTINCT topic, "partition", "offset", value FROM post_messages)"""

TOPIC_INSPECT_SQL = """SELECT DISTINCT topic, key, value, "offset", "partition" FROM post_messages
WHERE topic = 'feed-posts'"""

MESSAGE_DEDUP_SQL = """SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM (
  SELECT * FROM post_messages UNION ALL SELECT * FROM postal_messages)"""

# ------------------------------------------------------------------ feed posts

FILTER_LANGUAGE_SQL = "SELECT post_id, created_at, lang, text, contributors FROM feed_posts WHERE lang IN ('fr')"

TRACK_TERMS_SQL = """SELECT post_id, created_at, lang, text, contributors FROM feed_posts
WHERE text IS NOT NULL
  AND list_has_any(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f\\x0B]+'), ['#big_data', '#spark'])"""

POST_TEXTS_SQL = "SELECT text FROM feed_posts"

POST_DETAILS_SQL = "SELECT text, contributors, lang FROM feed_posts"

_TOKENS = """SELECT post_id, created_at, lang, unnest(string_split(text, ' ')) AS token FROM feed_posts"""

HASHTAGS_SQL = f"SELECT token AS hashtag FROM ({_TOKENS}) WHERE starts_with(token, '#')"

HASHTAGS_BY_LANGUAGE_SQL = f"SELECT token AS hashtag FROM ({_TOKENS}) WHERE starts_with(token, '#') AND lang = 'fr'"

HASHTAGS_WITH_PREFIX_SQL = (
    f"SELECT token AS hashtag FROM ({_TOKENS}) WHERE starts_with(token, '#big_data') AND lang = 'fr'"
)

# Brute force: every occurrence copied into each of the 20 windows that hold it.
HASHTAG_WINDOW_COUNTS_SQL = f"""WITH tags AS (
  SELECT created_at, token AS hashtag FROM ({_TOKENS}) WHERE starts_with(token, '#') AND lang = 'fr'
),
starts AS (
  SELECT (epoch_us(created_at) // 15000000 - k) * 15000000 AS start_us, hashtag
  FROM tags, range(0, 20) AS r(k)
)
SELECT timezone('UTC', make_timestamptz(start_us)) AS window_start,
       timezone('UTC', make_timestamptz(start_us + 300000000)) AS window_end,
       hashtag, count(*) AS tag_count
FROM starts GROUP BY start_us, hashtag"""

HASHTAG_TOP_K_SQL = f"""WITH counts AS (
  SELECT lang, token AS hashtag, count(*) AS tag_count
  FROM ({_TOKENS}) WHERE starts_with(token, '#') AND lang IS NOT NULL GROUP BY lang, token
),
ranked AS (
  SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY tag_count DESC, hashtag ASC) AS INTEGER) AS rank,
         hashtag, tag_count FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

HASHTAG_TRENDS_SQL = """WITH once AS (
  SELECT DISTINCT ON (post_id) lang, CAST(strftime(created_at, '%Y-%m-%d') AS DATE) AS day, text
  FROM feed_posts WHERE lang IS NOT NULL
),
tokens AS (SELECT lang, day, unnest(string_split(text, ' ')) AS hashtag FROM once),
counts AS (
  SELECT lang, day, hashtag, count(*) AS tag_count FROM tokens WHERE starts_with(hashtag, '#') GROUP BY ALL
),
trends AS (
  SELECT now.lang, now.day, now.hashtag, now.tag_count, CAST(coalesce(sum(old.tag_count), 0) AS BIGINT) AS week_before
  FROM counts now LEFT JOIN counts old ON old.lang = now.lang AND old.hashtag = now.hashtag
    AND now.day - old.day BETWEEN 1 AND 7
  GROUP BY ALL
)
SELECT lang, day,
       CAST(row_number() OVER (PARTITION BY lang, day ORDER BY 7 * tag_count - week_before DESC, hashtag) AS INTEGER) AS rank,
       hashtag, tag_count, week_before, tag_count - week_before / 7 AS rise
FROM trends QUALIFY rank <= 10"""

# ---------------------------------------------------------------------- retail

_INT = "TRY_CAST(trunc(TRY_CAST(trim({c}) AS DECIMAL(38, 18))) AS INTEGER)"
_DBL = "TRY_CAST(trim({c}) AS DOUBLE)"

RETAIL_IDENTIFIERS_SQL = f"""SELECT {_INT.format(c='_c0')} AS client_id, {_INT.format(c='"StockCode"')} AS stock_code,
       {_INT.format(c='"InvoiceNo"')} AS invoice_no FROM retail_lines"""

_LINE_TOTAL = (
    f"round(CAST(CAST({_DBL.format(c='Quantity')} * {_DBL.format(c='UnitPrice')} AS VARCHAR) AS DECIMAL(38, 20)), 2)"
    "::DOUBLE"
)

_ENRICHED_CTE = f"""enriched AS (
  SELECT _c0 AS client_id, "InvoiceNo", {_INT.format(c='"StockCode"')} AS "StockCode", "Description", "Quantity",
         "InvoiceDate", "UnitPrice", "Country", 50 AS constant_value,
         concat_ws('|', "InvoiceNo", _c0) AS order_key, {_LINE_TOTAL} AS line_total,
         {{now_ts}} AS created_at
  FROM retail_lines
),
discounted AS (
  SELECT *, CASE WHEN line_total > 15 THEN 3 ELSE 0 END AS flat_discount FROM enriched
),
priced AS (
  SELECT *, line_total - flat_discount AS net_total,
         CASE WHEN line_total < 15 THEN 0 WHEN line_total <= 20 THEN 3 WHEN line_total > 20 THEN 4 END
           AS tier_discount
  FROM discounted
)"""

RETAIL_ENRICH_SQL = f"WITH {_ENRICHED_CTE}\nSELECT * FROM priced"

RETAIL_UNDISCOUNTED_SQL = (
    f"WITH {_ENRICHED_CTE}\nSELECT * FROM priced "
    "WHERE tier_discount = 0 AND \"Country\" IN ('United Kingdom', 'France', 'USA')"
)

RETAIL_COUNTRY_TOTALS_SQL = (
    f"WITH {_ENRICHED_CTE}\nSELECT \"Country\", count(*) AS line_count, sum(net_total) AS net_sum "
    "FROM priced GROUP BY \"Country\""
)

RETAIL_INVOICE_TOTALS_SQL = (
    f"WITH {_ENRICHED_CTE}\nSELECT \"InvoiceNo\", count(*) AS line_count, sum(net_total) AS net_sum, "
    "coalesce(starts_with(\"InvoiceNo\", 'C'), false) AS is_cancellation FROM priced GROUP BY \"InvoiceNo\""
)

INTEGER_DIVIDE_SQL = f"""SELECT q AS quantity, CAST(CASE WHEN q IS NOT NULL THEN trunc(q / 12) END AS DOUBLE) AS full_packs
FROM (SELECT {_INT.format(c='Quantity')} AS q FROM retail_lines)"""

# ---------------------------------------------------------------------- orders

_LINES = "SELECT orderid AS line_orderid, linenumber, productid, quantity FROM order_lines"
_ORDERS = "SELECT orderid AS order_orderid, customerid, orderdate, status FROM shop_orders"

JOIN_INNER_SQL = f"SELECT * FROM ({_LINES}) l JOIN ({_ORDERS}) o ON l.line_orderid = o.order_orderid"

JOIN_FULL_OUTER_SQL = f"SELECT * FROM ({_LINES}) l FULL OUTER JOIN ({_ORDERS}) o ON l.line_orderid = o.order_orderid"

JOIN_THREE_WAY_SQL = f"""SELECT l.line_orderid, l.linenumber, l.productid AS line_productid, l.quantity,
       o.order_orderid, o.customerid, o.orderdate, o.status,
       p.productid AS product_productid, p.name, p.category, p.listprice
FROM ({_LINES}) l JOIN ({_ORDERS}) o ON l.line_orderid = o.order_orderid
JOIN products p ON l.productid = p.productid"""

ORDER_VALUE_REPORT_SQL = f"""WITH joined AS (
  SELECT substr(o.orderdate, 1, 7) AS month, p.category,
         {_DBL.format(c='l.quantity')} * {_DBL.format(c='p.listprice')} AS value
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid)
  JOIN (SELECT DISTINCT * FROM products) p USING (productid)
)
SELECT ['month and category', 'month', 'category', 'all'][1 + GROUPING(month, category)] AS level, month, category,
       count(*) AS line_count, sum(value) AS order_value
FROM joined GROUP BY CUBE (month, category)"""

LENIENT_CAST_SQL = f"""SELECT {_INT.format(c='orderid')} AS orderid, {_INT.format(c='productid')} AS productid,
       {_INT.format(c='quantity')} AS quantity FROM order_lines"""

# ------------------------------------------------------------------------ text

# Space tokens with trailing empty tokens dropped: '' -> [''], spaces only -> [].
_SPACE_TOKENS = """CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({c}, ' '), ' ') END"""

ROW_COUNT_SQL = "SELECT count(*) AS line_count FROM text_lines"

# Full Unicode upper-casing expands 'ß' to 'SS' and the Latin ligatures to their
# letters; DuckDB maps characters one to one, so those are expanded first.
_EXPANSIONS = (("ß", "ss"), ("ﬀ", "ff"), ("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬃ", "ffi"), ("ﬄ", "ffl"), ("ﬅ", "st"), ("ﬆ", "st"))
_EXPANDED = "value"
for _src, _dst in _EXPANSIONS:
    _EXPANDED = f"replace({_EXPANDED}, '{_src}', '{_dst}')"
_UPPER = f"upper({_EXPANDED})"

LINE_PROFILE_SQL = f"""SELECT {_UPPER} AS upper_text, CAST(length(value) AS INTEGER) AS n_chars,
       contains(value, 'data') AS has_keyword, {_SPACE_TOKENS.format(c=_UPPER)} AS tokens
FROM text_lines"""

_WORDS = f"SELECT unnest({_SPACE_TOKENS.format(c='value')}) AS word FROM text_lines"

WORD_COUNT_SQL = f"SELECT word, count(*) AS occurrences FROM ({_WORDS}) GROUP BY word"

TRIMMED_LENGTH_SQL = """SELECT value,
       CAST(length(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS INTEGER) AS trimmed_length
FROM text_lines"""

FILTER_CONTAINS_SQL = f"SELECT word, 1 AS one FROM ({_WORDS}) WHERE contains(word, 'data')"

TEMP_VIEW_SQL_SQL = ENGAGEMENT_BY_QUARTER_HOUR_SQL

GLOBAL_VIEW_SQL_SQL = JSON_PARSE_SQL
