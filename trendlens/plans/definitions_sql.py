"""Plain-SQL definitions of the batch jobs, used to test them.

Each constant states in SQL (DuckDB dialect, over the raw tables registered as
views under their own names) what the job of the same name returns.  Rows tied
at a top-k cut are resolved by the same total order the jobs use, so results can
be compared exactly.
"""

# Typing rules and the exact-text category join, shared by every statement.
TYPED_SNAPSHOTS_SQL = r"""
SELECT s.video_id, s.category_id, c.category,
  CASE WHEN regexp_full_match(s.trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
       THEN CAST(try_strptime('20' || s.trending_date, '%Y.%d.%m') AS DATE) END AS trending_date,
  s.title, s.channel_title,
  CASE WHEN regexp_full_match(s.publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
       THEN try_strptime(s.publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS publish_time,
  s.tags,
  CASE WHEN regexp_full_match(trim(s.views), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.views) AS BIGINT) END AS views,
  CASE WHEN regexp_full_match(trim(s.likes), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.likes) AS BIGINT) END AS likes,
  CASE WHEN regexp_full_match(trim(s.dislikes), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.dislikes) AS BIGINT) END AS dislikes,
  CASE WHEN regexp_full_match(trim(s.comment_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.comment_count) AS BIGINT) END AS comment_count,
  CASE WHEN lower(trim(s.comments_disabled)) IN ('true', 't', 'yes', 'y', '1') THEN true
       WHEN lower(trim(s.comments_disabled)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS comments_disabled,
  CASE WHEN lower(trim(s.ratings_disabled)) IN ('true', 't', 'yes', 'y', '1') THEN true
       WHEN lower(trim(s.ratings_disabled)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS ratings_disabled
FROM trend_snapshots s LEFT JOIN trend_categories c ON s.category_id = c.category_id
"""

_VIDEO = (
    "video_id, category_id, category, trending_date, title, channel_title, publish_time, tags, "
    "views, likes, dislikes, comment_count, comments_disabled, ratings_disabled"
)
_TIEBREAK = ", ".join(f"{c} ASC NULLS LAST" for c in _VIDEO.split(", "))
_TOTALS = "total_videos, total_views, total_likes, total_dislikes, total_comment_count, like_dislike_ratio"

_BASE = f"""
typed AS ({TYPED_SNAPSHOTS_SQL}),
dated AS (SELECT *, CAST(year(trending_date) AS INTEGER) AS year, CAST(month(trending_date) AS INTEGER) AS month
          FROM typed WHERE trending_date IS NOT NULL),
latest_overall AS (SELECT {_VIDEO} FROM dated
                   QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id)),
latest_yearly AS (SELECT {_VIDEO}, year FROM dated
                  QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id, year)),
latest_monthly AS (SELECT {_VIDEO}, year, month FROM dated
                   QUALIFY trending_date = max(trending_date) OVER (PARTITION BY video_id, year, month)),
latest_monthly_as_coded AS (SELECT *, CAST(month(trending_date) AS INTEGER) AS month FROM latest_yearly)
"""


def _with(body: str) -> str:
    return f"WITH {_BASE} {body}"


def _ratio(likes: str, dislikes: str, float_numerator: bool = False) -> str:
    net = f"CAST(CAST({likes} - {dislikes} AS FLOAT) AS DOUBLE)" if float_numerator else f"CAST({likes} - {dislikes} AS DOUBLE)"
    return f"CASE WHEN {likes} + {dislikes} > 0 THEN {net} / CAST({likes} + {dislikes} AS DOUBLE) ELSE 0.0 END"


_INTERACTION = "views + likes + dislikes + comment_count"
_AGE = "datediff('day', CAST(publish_time AS DATE), trending_date)"


def _totals(source: str, key: str, float_numerator: bool = False) -> str:
    agg = (
        f"SELECT {key}, CAST(count(*) AS BIGINT) AS total_videos, CAST(sum(views) AS BIGINT) AS total_views, "
        f"CAST(sum(likes) AS BIGINT) AS total_likes, CAST(sum(dislikes) AS BIGINT) AS total_dislikes, "
        f"CAST(sum(comment_count) AS BIGINT) AS total_comment_count FROM {source} GROUP BY {key}"
    )
    return f"SELECT *, {_ratio('total_likes', 'total_dislikes', float_numerator)} AS like_dislike_ratio FROM ({agg})"


_CHANNEL_TOTALS = f"channel_totals AS ({_totals('latest_overall', 'channel_title')})"
_CATEGORY_TOTALS = (
    f"category_totals AS (SELECT t.category_id, c.category, {_TOTALS} "
    f"FROM ({_totals('latest_overall', 'category_id')}) t "
    f"LEFT JOIN trend_categories c ON t.category_id = c.category_id)"
)


def _top(source: str, cols: str, measure_expr: str, measure: str, descending: bool, where: str = "") -> str:
    direction = "DESC" if descending else "ASC"
    tiebreak = ", ".join(f"{c} ASC NULLS LAST" for c in cols.split(", "))
    order = f"{measure} {direction} NULLS LAST, {tiebreak}"
    return (
        f"SELECT {cols}, {measure}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position "
        f"FROM (SELECT {cols}, {measure_expr} AS {measure} FROM {source} {where}) "
        f"ORDER BY {order} LIMIT 3"
    )


def _rank(source: str, select: str, groups: str, order: str, where: str = "") -> str:
    return (
        f"SELECT * FROM (SELECT {select}, CAST(rank() OVER (PARTITION BY {groups} ORDER BY {order}) AS INTEGER) AS rank "
        f"FROM {source} {where}) WHERE rank <= 3"
    )


TYPED_SNAPSHOTS = _with(f"SELECT {_VIDEO} FROM typed")
LATEST_OVERALL = _with("SELECT * FROM latest_overall")
LATEST_YEARLY = _with("SELECT * FROM latest_yearly")
LATEST_MONTHLY = _with("SELECT * FROM latest_monthly")
LATEST_MONTHLY_AS_CODED = _with("SELECT * FROM latest_monthly_as_coded")

SNAPSHOT_ROW_COUNTS = (
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM trend_categories) AS category_rows, "
    "(SELECT CAST(count(*) AS BIGINT) FROM trend_snapshots s LEFT JOIN trend_categories c "
    "ON s.category_id = c.category_id) AS snapshot_rows"
)

LATEST_DATE_TIES = _with(
    "SELECT video_id, max(trending_date) AS trending_date, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT ({_VIDEO})) AS BIGINT) AS distinct_rows "
    "FROM latest_overall GROUP BY video_id HAVING count(*) >= 2"
)

VIDEO_METRICS = _with(
    f"SELECT {_VIDEO}, {_INTERACTION} AS user_interaction, {_ratio('likes', 'dislikes')} AS like_dislike_ratio, "
    f"CAST({_AGE} AS INTEGER) AS age_days, "
    f"CAST(views AS DOUBLE) / nullif({_AGE}, 0) AS avg_daily_views, "
    "CAST(comment_count AS DOUBLE) / nullif(views, 0) AS comment_view_ratio, "
    "CAST(likes AS DOUBLE) / nullif(views, 0) AS like_view_ratio FROM latest_overall"
)

CHANNEL_TOTALS = _with(f", {_CHANNEL_TOTALS} SELECT channel_title, {_TOTALS} FROM channel_totals")
CATEGORY_TOTALS = _with(f", {_CATEGORY_TOTALS} SELECT * FROM category_totals")

TOP_VIDEOS_INTERACTION = _with(_top("latest_overall", _VIDEO, _INTERACTION, "user_interaction", True))
BOTTOM_VIDEOS_INTERACTION = _with(_top("latest_overall", _VIDEO, _INTERACTION, "user_interaction", False))
TOP_VIDEOS_DAILY_VIEWS = _with(
    _top("latest_overall", _VIDEO, f"CAST(views AS DOUBLE) / nullif({_AGE}, 0)", "avg_daily_views", True)
)
TOP_VIDEOS_COMMENT_RATE = _with(
    _top(
        "latest_overall", _VIDEO, "CAST(comment_count AS DOUBLE) / nullif(views, 0)", "comment_view_ratio", True,
        "WHERE NOT comments_disabled AND CAST(comment_count AS DOUBLE) / nullif(views, 0) >= 0.005",
    )
)
TOP_VIDEOS_LIKE_RATE = _with(
    _top(
        "latest_overall", _VIDEO, "CAST(likes AS DOUBLE) / nullif(views, 0)", "like_view_ratio", True,
        "WHERE NOT ratings_disabled AND CAST(likes AS DOUBLE) / nullif(views, 0) >= 0.04",
    )
)


def _category_year(metric: str, where: str, as_coded: bool) -> str:
    groups = "category_id" if as_coded else "category_id, year"
    source = f"(SELECT {_VIDEO}, year, {_INTERACTION} AS user_interaction FROM latest_yearly {where})"
    return _with(_rank(source, f"{_VIDEO}, year, user_interaction", groups, f"{metric} DESC NULLS LAST"))


def _category_month(metric: str, where: str, as_coded: bool) -> str:
    groups = "category_id" if as_coded else "category_id, year, month"
    source = "latest_monthly_as_coded" if as_coded else "latest_monthly"
    return _with(_rank(source, f"{_VIDEO}, year, month", groups, f"{metric} DESC NULLS LAST", where))


def _month_ratio(descending: bool, second: str, as_coded: bool) -> str:
    source = "latest_monthly_as_coded" if as_coded else "latest_monthly"
    scored = (
        f"(SELECT {_VIDEO}, year, month, {_ratio('likes', 'dislikes', as_coded)} AS like_dislike_ratio "
        f"FROM {source} WHERE NOT ratings_disabled)"
    )
    direction = "DESC" if descending else "ASC"
    return _with(
        _rank(scored, f"{_VIDEO}, year, month, like_dislike_ratio", "year, month",
              f"like_dislike_ratio {direction} NULLS LAST, {second} DESC NULLS LAST")
    )


_COMMENTS_ON = "WHERE NOT comments_disabled"
_RATINGS_ON = "WHERE NOT ratings_disabled"

CATEGORY_YEAR_VIEWS = _category_year("views", "", False)
CATEGORY_YEAR_COMMENTS = _category_year("comment_count", _COMMENTS_ON, False)
CATEGORY_YEAR_LIKES = _category_year("likes", _RATINGS_ON, False)
CATEGORY_YEAR_INTERACTION = _category_year("user_interaction", "", False)
CATEGORY_YEAR_VIEWS_AS_CODED = _category_year("views", "", True)
CATEGORY_YEAR_COMMENTS_AS_CODED = _category_year("comment_count", _COMMENTS_ON, True)
CATEGORY_YEAR_LIKES_AS_CODED = _category_year("likes", _RATINGS_ON, True)
CATEGORY_YEAR_INTERACTION_AS_CODED = _category_year("user_interaction", "", True)

CATEGORY_MONTH_VIEWS = _category_month("views", "", False)
CATEGORY_MONTH_LIKES = _category_month("likes", _RATINGS_ON, False)
CATEGORY_MONTH_DISLIKES = _category_month("dislikes", _RATINGS_ON, False)
CATEGORY_MONTH_VIEWS_AS_CODED = _category_month("views", "", True)
CATEGORY_MONTH_LIKES_AS_CODED = _category_month("likes", _RATINGS_ON, True)
CATEGORY_MONTH_DISLIKES_AS_CODED = _category_month("dislikes", _RATINGS_ON, True)

MONTH_MOST_LIKED = _month_ratio(True, "likes", False)
MONTH_MOST_DISLIKED = _month_ratio(False, "dislikes", False)
MONTH_MOST_LIKED_AS_CODED = _month_ratio(True, "likes", True)
MONTH_MOST_DISLIKED_AS_CODED = _month_ratio(False, "dislikes", True)

_CH = f", {_CHANNEL_TOTALS} "
_CA = f", {_CATEGORY_TOTALS} "


def _totals_top(cte: str, source: str, keys: str, metric: str, descending: bool) -> str:
    cols = f"{keys}, {_TOTALS}"
    direction = "DESC" if descending else "ASC"
    others = [c for c in cols.split(", ") if c != metric]
    order = f"{metric} {direction} NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in others)
    return _with(
        f"{cte} SELECT {cols}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position "
        f"FROM {source} ORDER BY {order} LIMIT 3"
    )


TOP_CHANNELS_VIEWS = _totals_top(_CH, "channel_totals", "channel_title", "total_views", True)
TOP_CHANNELS_LIKED = _totals_top(_CH, "channel_totals", "channel_title", "like_dislike_ratio", True)
TOP_CHANNELS_DISLIKED = _totals_top(_CH, "channel_totals", "channel_title", "like_dislike_ratio", False)
TOP_CHANNELS_COMMENTS = _totals_top(_CH, "channel_totals", "channel_title", "total_comment_count", True)
TOP_CATEGORIES_VIEWS = _totals_top(_CA, "category_totals", "category_id, category", "total_views", True)
TOP_CATEGORIES_LIKED = _totals_top(_CA, "category_totals", "category_id, category", "like_dislike_ratio", True)
TOP_CATEGORIES_DISLIKED = _totals_top(_CA, "category_totals", "category_id, category", "like_dislike_ratio", False)
TOP_CATEGORIES_COMMENTS = _totals_top(_CA, "category_totals", "category_id, category", "total_comment_count", True)

_CHECK = [
    ("views", "CASE WHEN regexp_full_match(trim(views), '[+-]?[0-9]+') THEN TRY_CAST(trim(views) AS BIGINT) END"),
    ("likes", "CASE WHEN regexp_full_match(trim(likes), '[+-]?[0-9]+') THEN TRY_CAST(trim(likes) AS BIGINT) END"),
    ("dislikes", "CASE WHEN regexp_full_match(trim(dislikes), '[+-]?[0-9]+') THEN TRY_CAST(trim(dislikes) AS BIGINT) END"),
    ("comment_count", "CASE WHEN regexp_full_match(trim(comment_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(comment_count) AS BIGINT) END"),
    ("trending_date", r"CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END"),
    ("publish_time", r"CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') END"),
    ("comments_disabled", "CASE WHEN lower(trim(comments_disabled)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN 1 END"),
    ("ratings_disabled", "CASE WHEN lower(trim(ratings_disabled)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN 1 END"),
]
_BAD = ", ".join(f"CASE WHEN {c} IS NOT NULL AND ({e}) IS NULL THEN '{c}' END" for c, e in _CHECK)
SNAPSHOT_REJECTS = (
    "SELECT * FROM (SELECT *, list_filter([" + _BAD + "], lambda x: x IS NOT NULL) AS bad_columns "
    "FROM trend_snapshots) WHERE len(bad_columns) > 0"
)

# --- topic messages --------------------------------------------------------------

_IS_OBJECT = (
    "(CASE WHEN record_value IS NOT NULL AND json_valid(record_value) "
    "THEN json_type(record_value) = 'OBJECT' ELSE false END)"
)
_SNAPSHOT_FIELDS = ", ".join(
    f"CASE WHEN {_IS_OBJECT} THEN json_extract_string(record_value, '$.\"{c}\"') END AS {c}"
    for c in (
        "video_id trending_date title channel_title category_id publish_time tags views likes dislikes "
        "comment_count thumbnail_link comments_disabled ratings_disabled video_error_or_removed description"
    ).split()
)
_OFFSETS = "SELECT DISTINCT topic, kafka_partition, record_offset, record_key, record_value FROM topic_records"

TOPIC_TO_LAKE = (
    f"SELECT kafka_partition, record_offset, {_SNAPSHOT_FIELDS} FROM ({_OFFSETS}) "
    f"WHERE topic = 'trending_snapshots' AND {_IS_OBJECT}"
)
TOPIC_REJECTS = (
    f"SELECT kafka_partition, record_offset, record_key, record_value FROM ({_OFFSETS}) "
    f"WHERE topic = 'trending_snapshots' AND record_value IS NOT NULL AND NOT {_IS_OBJECT}"
)
CATEGORY_TOPIC_TO_LAKE = (
    f"SELECT CASE WHEN {_IS_OBJECT} THEN json_extract_string(record_value, '$.category_id') END AS category_id, "
    f"CASE WHEN {_IS_OBJECT} THEN json_extract_string(record_value, '$.category') END AS category FROM ({_OFFSETS}) "
    f"WHERE topic = 'category_title' AND {_IS_OBJECT}"
)
STREAM_LANDED_COUNTS = (
    "SELECT topic, kafka_partition, "
    f"CAST(count(*) FILTER (WHERE {_IS_OBJECT}) AS BIGINT) AS landed, "
    "CAST(count(*) FILTER (WHERE record_value IS NULL) AS BIGINT) AS tombstones, "
    f"CAST(count(*) FILTER (WHERE record_value IS NOT NULL AND NOT {_IS_OBJECT}) AS BIGINT) AS rejected, "
    f"max(record_offset) AS max_offset FROM ({_OFFSETS}) GROUP BY topic, kafka_partition"
)

# --- trend measures -----------------------------------------------------------------

VIDEO_TRENDING_STREAKS = _with(
    "SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id ORDER BY min(trending_date)) AS INTEGER) AS streak, "
    "min(trending_date) AS streak_start, max(trending_date) AS streak_end, CAST(count(*) AS BIGINT) AS days "
    "FROM (SELECT video_id, trending_date, "
    "date_diff('day', DATE '1970-01-01', trending_date) - row_number() OVER (PARTITION BY video_id ORDER BY trending_date) AS island "
    "FROM (SELECT DISTINCT video_id, trending_date FROM typed WHERE trending_date IS NOT NULL)) "
    "GROUP BY video_id, island"
)

CATEGORY_MONTHLY_SHARE = _with(
    "SELECT t.year, t.month, t.category_id, c.category, t.videos, t.views, "
    "CAST(t.views AS DOUBLE) / nullif(CAST(sum(t.views) OVER (PARTITION BY t.year, t.month) AS DOUBLE), 0) AS share "
    "FROM (SELECT year, month, category_id, CAST(count(*) AS BIGINT) AS videos, CAST(sum(views) AS BIGINT) AS views "
    "FROM latest_monthly GROUP BY year, month, category_id) t "
    "LEFT JOIN trend_categories c ON t.category_id = c.category_id"
)

CHANNEL_DAILY_GAIN = _with(
    "SELECT channel_title, trending_date, CAST(count(*) AS BIGINT) AS videos, "
    "CAST(count(*) FILTER (WHERE first_day) AS BIGINT) AS new_videos, "
    "CAST(sum(views - previous) AS BIGINT) AS views_gained "
    "FROM (SELECT channel_title, trending_date, views, "
    "last_value(views IGNORE NULLS) OVER (PARTITION BY video_id ORDER BY trending_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous, "
    "row_number() OVER (PARTITION BY video_id ORDER BY trending_date) = 1 AS first_day "
    "FROM (SELECT video_id, channel_title, trending_date, views FROM typed WHERE trending_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY video_id, trending_date "
    "ORDER BY views DESC NULLS LAST, channel_title DESC NULLS LAST) = 1)) "
    "GROUP BY channel_title, trending_date"
)

CHANNEL_MONTHLY_MOMENTUM = (
    "WITH daily AS (" + CHANNEL_DAILY_GAIN + ") "
    "SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY views_gained DESC NULLS LAST) AS INTEGER) AS rank "
    "FROM (SELECT CAST(year(trending_date) AS INTEGER) AS year, CAST(month(trending_date) AS INTEGER) AS month, channel_title, "
    "CAST(sum(views_gained) AS BIGINT) AS views_gained, CAST(sum(new_videos) AS BIGINT) AS new_videos "
    "FROM daily GROUP BY 1, 2, 3)) WHERE rank <= 3"
)

CATEGORY_TOP_TAGS = _with(
    "SELECT r.category_id, c.category, r.tag, r.uses, r.rank FROM ("
    "SELECT *, CAST(rank() OVER (PARTITION BY category_id ORDER BY uses DESC) AS INTEGER) AS rank FROM ("
    "SELECT category_id, tag, CAST(count(*) AS BIGINT) AS uses FROM ("
    "SELECT category_id, CASE WHEN starts_with(item, '\"') AND ends_with(item, '\"') AND length(item) >= 2 "
    "THEN substr(item, 2, length(item) - 2) ELSE item END AS tag "
    "FROM (SELECT category_id, unnest(string_split(tags, '|')) AS item FROM latest_overall WHERE tags IS NOT NULL)) "
    "WHERE tag <> '' AND tag <> '[none]' GROUP BY category_id, tag)) r "
    "LEFT JOIN trend_categories c ON r.category_id = c.category_id WHERE r.rank <= 3"
)

_TAG = "lower(trim(u.item, ' '))"
TAG_ASSOCIATIONS = _with(
    f"""
, items AS (SELECT video_id, {_TAG} AS t FROM latest_overall, unnest(string_split(tags, '|')) AS u(item)),
bare AS (SELECT DISTINCT video_id, CASE WHEN length(t) >= 2 AND t LIKE '"%"' THEN trim(t[2:-2], ' ') ELSE t END AS tag FROM items),
used AS (SELECT * FROM bare WHERE tag NOT IN ('', '[none]')),
n AS (SELECT count(DISTINCT video_id) AS n FROM used),
uses AS (SELECT tag, count(*) AS uses FROM used GROUP BY tag),
pairs AS (SELECT a.tag, b.tag AS with_tag, count(*) AS videos FROM used a JOIN used b ON a.video_id = b.video_id AND a.tag <> b.tag GROUP BY ALL)
SELECT p.tag, p.with_tag, p.videos, p.videos / ua.uses AS confidence, p.videos / ua.uses / (ub.uses / n.n) AS lift
FROM pairs p JOIN uses ua ON p.tag = ua.tag JOIN uses ub ON p.with_tag = ub.tag, n WHERE p.videos * 100 >= n.n
"""
)

PUBLISH_SLOT_INSIGHTS = _with(
    """
, videos AS (SELECT min(publish_time) AS published, min(trending_date) AS first_day, max(views) AS peak FROM typed GROUP BY video_id)
SELECT CAST(isodow(published) AS INTEGER) AS weekday, CAST(hour(published) AS INTEGER) AS hour, count(*) AS videos,
  CAST(median(datediff('day', CAST(published AS DATE), first_day)) AS DOUBLE) AS median_days, CAST(median(peak) AS DOUBLE) AS median_views
FROM videos WHERE published IS NOT NULL AND first_day IS NOT NULL GROUP BY ALL
"""
)

RISING_TAGS = _with(
    f"""
, items AS (SELECT year * 12 + month AS m, video_id, {_TAG} AS t FROM latest_monthly, unnest(string_split(tags, '|')) AS u(item)),
bare AS (SELECT DISTINCT m, video_id, CASE WHEN length(t) >= 2 AND t LIKE '"%"' THEN trim(t[2:-2], ' ') ELSE t END AS tag FROM items),
used AS (SELECT * FROM bare WHERE tag NOT IN ('', '[none]') AND video_id IS NOT NULL),
n AS (SELECT m, count(DISTINCT video_id) AS n FROM used GROUP BY m),
uses AS (SELECT m, tag, count(*) AS videos FROM used GROUP BY m, tag),
gains AS (SELECT u.m, u.tag, u.videos, n.n, coalesce(b.videos, 0) AS videos_before, p.n AS n_before, u.videos * p.n - coalesce(b.videos, 0) * n.n AS gain
  FROM uses u JOIN n ON u.m = n.m JOIN n p ON p.m = u.m - 1 LEFT JOIN uses b ON b.m = u.m - 1 AND b.tag = u.tag)
SELECT CAST((m - 1) // 12 AS INTEGER) AS year, CAST((m - 1) % 12 + 1 AS INTEGER) AS month, tag, videos, videos / n AS share,
  videos_before / n_before AS share_before, CAST(rank() OVER (PARTITION BY m ORDER BY gain DESC) AS INTEGER) AS rank
FROM gains WHERE gain > 0 QUALIFY rank <= 3
"""
)

TRENDING_SURVIVAL = _with(
    """
, stays AS (SELECT video_id, min(trending_date) AS since, max(trending_date) AS until FROM typed WHERE trending_date IS NOT NULL GROUP BY video_id),
seen AS (SELECT DISTINCT video_id, category_id FROM latest_overall),
videos AS (SELECT category_id, datediff('day', since, until) + 1 AS days, until < (SELECT max(trending_date) FROM typed) AS gone
  FROM seen JOIN stays ON seen.video_id IS NOT DISTINCT FROM stays.video_id),
steps AS (SELECT category_id, days, count(*) FILTER (WHERE gone) AS left_list FROM videos GROUP BY ALL HAVING left_list > 0),
risks AS (SELECT s.category_id, s.days, (SELECT count(*) FROM videos v WHERE v.category_id IS NOT DISTINCT FROM s.category_id AND v.days >= s.days) AS at_risk, s.left_list FROM steps s)
SELECT category_id, CAST(days AS INTEGER) AS days, at_risk, left_list,
  product(1 - left_list / at_risk) OVER (PARTITION BY category_id ORDER BY days) AS share_staying FROM risks
"""
)
