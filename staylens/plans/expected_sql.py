"""What the batch jobs return, stated as DuckDB SQL over the same tables.

Each constant is one SELECT over the views ``bookings``, ``weather_feed`` and
``preference_docs`` and is named after the job it specifies, with the job's default
parameters (update year 2017, seed year 2016).  The tests run both and compare the rows.
The SQL is written for clarity, not speed: it materialises every (booking, weather) pair.
"""

from __future__ import annotations

_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT')"


def _text(field: str) -> str:
    return f"CASE WHEN json_type(v, '$.{field}') = 'VARCHAR' THEN json_extract_string(v, '$.{field}') END AS {field}"


def _number(field: str) -> str:
    return (f"CASE WHEN json_type(v, '$.{field}') IN {_NUMBER_TYPES} "
            f"THEN CAST(json_extract(v, '$.{field}') AS DOUBLE) "
            f"WHEN json_type(v, '$.{field}') = 'VARCHAR' AND json_extract_string(v, '$.{field}') = 'NaN' "
            f"THEN CAST('NaN' AS DOUBLE) END AS {field}")


# Decoded weather messages: payload fields plus the message position, one row per message.
_WEATHER_CTES = f"""
weather_text AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(s) THEN s END AS j
  FROM (SELECT *, try(decode(value)) AS s FROM weather_feed)
),
weather_obj AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v
  FROM weather_text
),
weather AS (
  SELECT "partition", "offset", "timestamp", v,
    CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.id') AS BIGINT) END AS id,
    {_text('name')}, {_text('country')}, {_text('city')}, {_text('address')},
    {_number('longitude')}, {_number('latitude')}, {_text('geohash')}, {_text('wthr_date')},
    {_number('avg_tmpr_f')}, {_number('avg_tmpr_c')}
  FROM weather_obj
)"""


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_cast({col} AS DATE) END")


_DURATION = f"CAST({_date('b.srch_co')} - {_date('b.srch_ci')} AS INTEGER)"

_CLASS = """CASE WHEN duration = 1 THEN 'short_stay'
         WHEN duration BETWEEN 2 AND 6 THEN 'standart_stay'
         WHEN duration BETWEEN 7 AND 13 THEN 'standart_extended_stay'
         WHEN duration BETWEEN 14 AND 30 THEN 'long_stay'
         ELSE 'erroneous' END"""


def _stays(year: int) -> str:
    return f"""stays_{year} AS (
  SELECT b.hotel_id, {_DURATION} AS duration, b.srch_children_cnt
  FROM bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date
  WHERE b.year = {year} AND w.avg_tmpr_c > 0
)"""


def _counts(name: str, source: str, children: bool, keys: str = "") -> str:
    child = "count(*) FILTER (WHERE srch_children_cnt > 0)" if children else "CAST(0 AS BIGINT)"
    return f"""{name} AS (
  SELECT {keys}hotel_id AS hotelId,
    {child} AS withChildren,
    count(*) FILTER (WHERE duration IS NULL OR duration <= 0 OR duration >= 31) AS erroneousData,
    count(*) FILTER (WHERE duration = 1) AS shortStay,
    count(*) FILTER (WHERE duration BETWEEN 2 AND 6) AS standartStay,
    count(*) FILTER (WHERE duration BETWEEN 7 AND 13) AS standartExtendedStay,
    count(*) FILTER (WHERE duration BETWEEN 14 AND 30) AS longStay
  FROM {source} GROUP BY {keys}hotel_id
)"""


def _argmax(p: str = "") -> str:
    return f"""CASE WHEN {p}shortStay >= {p}standartStay AND {p}shortStay >= {p}standartExtendedStay AND {p}shortStay >= {p}longStay THEN 'short_stay'
         WHEN {p}standartStay >= {p}standartExtendedStay AND {p}standartStay >= {p}longStay THEN 'standart_stay'
         WHEN {p}standartExtendedStay >= {p}longStay THEN 'standart_extended_stay'
         ELSE 'long_stay' END"""


def _legacy(p: str = "") -> str:
    return f"""CASE WHEN {p}longStay > {p}shortStay THEN 'long_stay'
         WHEN {p}standartExtendedStay > {p}shortStay THEN 'standart_extended_stay'
         WHEN {p}standartStay > {p}shortStay THEN 'standart_stay'
         ELSE 'short_stay' END"""


_BUCKET = "CAST(1625310204 + 10 * (((hotelId % 10) + 10) % 10) AS VARCHAR)"
_COUNTERS = "withChildren, erroneousData, shortStay, standartStay, standartExtendedStay, longStay"


def _finish(source: str, keys: str = "") -> str:
    return f"""SELECT {keys}hotelId, {_BUCKET} AS batchTimestamp, {_COUNTERS},
       {_argmax()} AS mostPopularStay
FROM {source}"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


WEATHER_JOIN = _with(_WEATHER_CTES) + """
SELECT b.id, b.hotel_id, b.srch_ci, b.srch_co, b.srch_children_cnt, w.avg_tmpr_c
FROM bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date
WHERE b.year = 2017"""

TEMPERATURE_FILTER = _with(_WEATHER_CTES) + """
SELECT id, wthr_date, avg_tmpr_c FROM weather WHERE avg_tmpr_c > 0"""

STAY_DURATION = f"""
SELECT b.id, b.hotel_id, b.srch_ci, b.srch_co, {_DURATION} AS duration FROM bookings b"""

STAY_INFO = _with(_WEATHER_CTES, _stays(2017)) + "SELECT hotel_id, duration, srch_children_cnt FROM stays_2017"

STAY_CLASS = _with(_WEATHER_CTES, _stays(2017)) + f"SELECT hotel_id, duration, {_CLASS} AS class FROM stays_2017"

ERRONEOUS_STAYS = _with(_WEATHER_CTES, _stays(2017)) + """
SELECT hotel_id, duration,
       CASE WHEN duration IS NULL THEN 'unparseable' WHEN duration <= 0 THEN 'non_positive' ELSE 'too_long' END AS reason
FROM stays_2017 WHERE duration IS NULL OR duration <= 0 OR duration >= 31"""

STAYS_PER_HOTEL = _with(_WEATHER_CTES, _stays(2017)) + """
SELECT hotel_id, count(*) AS stays FROM stays_2017 GROUP BY hotel_id"""

STAY_CLASS_COUNTS = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + """
SELECT hotelId, erroneousData, shortStay, standartStay, standartExtendedStay, longStay FROM c"""

CHILDREN_COUNTS = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + """
SELECT hotelId, withChildren FROM c"""

EXTENDED_PREFERENCES = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + _finish("c")

DURATION_PREFERENCES = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", False)) + _finish("c")

PREFERENCES_BY_MODE = EXTENDED_PREFERENCES

_ALL_YEAR_STAYS = f"""stays_all AS (
  SELECT b.year, b.hotel_id, {_DURATION} AS duration, b.srch_children_cnt
  FROM bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date
  WHERE w.avg_tmpr_c > 0
)"""

YEARLY_PREFERENCES = (_with(_WEATHER_CTES, _ALL_YEAR_STAYS, _counts("c", "stays_all", True, keys="year, "))
                      + _finish("c", keys="year, "))

MOST_POPULAR_STAY = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + f"""
SELECT hotelId, shortStay, standartStay, standartExtendedStay, longStay, {_argmax()} AS mostPopularStay FROM c"""

MOST_POPULAR_STAY_LEGACY = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + f"""
SELECT hotelId, shortStay, standartStay, standartExtendedStay, longStay, {_legacy()} AS mostPopularStay FROM c"""

LABEL_DISAGREEMENT = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + f"""
SELECT hotelId, argmax_label, legacy_label FROM (
  SELECT hotelId, {_argmax()} AS argmax_label, {_legacy()} AS legacy_label FROM c)
WHERE argmax_label <> legacy_label"""

BUCKET_TIMESTAMP = """
SELECT hotel_id, CAST(1625310204 + 10 * (((hotel_id % 10) + 10) % 10) AS VARCHAR) AS batchTimestamp
FROM (SELECT DISTINCT hotel_id FROM bookings WHERE hotel_id IS NOT NULL)"""

HISTORY_BASELINE = _with(_WEATHER_CTES, _stays(2016), _counts("c", "stays_2016", False)) + _finish("c")


_SUMMED = """summed AS (
  SELECT u.hotelId,
    u.withChildren + coalesce(s.withChildren, 0) AS withChildren,
    u.erroneousData + coalesce(s.erroneousData, 0) AS erroneousData,
    u.shortStay + coalesce(s.shortStay, 0) AS shortStay,
    u.standartStay + coalesce(s.standartStay, 0) AS standartStay,
    u.standartExtendedStay + coalesce(s.standartExtendedStay, 0) AS standartExtendedStay,
    u.longStay + coalesce(s.longStay, 0) AS longStay
  FROM upd u LEFT JOIN seed s ON u.hotelId = s.hotelId
)"""


def _seeded(seed_children: bool) -> str:
    return _with(_WEATHER_CTES, _stays(2016), _stays(2017), _counts("seed", "stays_2016", seed_children),
                 _counts("upd", "stays_2017", True), _SUMMED)


SEEDED_PREFERENCES = _seeded(False) + _finish("summed")
SEEDED_PREFERENCES_EXTENDED_HISTORY = _seeded(True) + _finish("summed")

POPULAR_CLASS_SHIFT = _seeded(False) + f"""
SELECT s.hotelId, {_argmax('s.')} AS label_2016, {_argmax('t.')} AS label_2017
FROM seed s JOIN summed t ON s.hotelId = t.hotelId
WHERE {_argmax('s.')} <> {_argmax('t.')}"""

# ---- inputs as read ----

WEATHER_TOPIC_SCAN = _with(_WEATHER_CTES) + """
SELECT id, name, country, city, address, longitude, latitude, geohash, wthr_date, avg_tmpr_f, avg_tmpr_c
FROM weather"""

_BOOKING_COLUMNS = """id, date_time, site_name, posa_continent, user_location_country, user_location_region,
  user_location_city, orig_destination_distance, user_id, is_mbile, is_package, channel, srch_ci, srch_co,
  srch_adults_int, srch_children_cnt, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id"""

AVRO_YEAR_SCAN = f"SELECT {_BOOKING_COLUMNS} FROM bookings WHERE year = 2017"

# ---- booking checks ----

DUPLICATE_BOOKING_ROWS = f"""
SELECT id, date_time, hotel_id, year, count(*) AS copies
FROM bookings GROUP BY {_BOOKING_COLUMNS}, year HAVING count(*) >= 2"""

AMENDED_BOOKINGS = """
SELECT id, count(*) AS versions, min(date_time) AS first_seen, max(date_time) AS last_seen
FROM (SELECT DISTINCT * FROM bookings) GROUP BY id HAVING count(*) >= 2"""

LATE_BOOKING_ROWS = """
SELECT id, date_time, year FROM bookings WHERE year <> try_cast(substr(date_time, 1, 4) AS INTEGER)"""

UNMATCHED_BOOKINGS = _with(_WEATHER_CTES) + """
SELECT b.id, b.hotel_id, b.srch_ci FROM bookings b
WHERE b.year = 2017
  AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.id = b.hotel_id AND w.wthr_date = b.srch_ci)"""

BOOKING_FUNNEL = _with(_WEATHER_CTES).rstrip() + f""", numbered AS (
  SELECT row_number() OVER () AS rid, * FROM bookings WHERE hotel_id IS NOT NULL
), per_row AS (
  SELECT b.rid, any_value(b.year) AS year, any_value(b.hotel_id) AS hotel_id,
         any_value({_DURATION}) AS duration,
         count(w.id) AS n_all, count(w.id) FILTER (WHERE w.avg_tmpr_c > 0) AS n_warm
  FROM numbered b LEFT JOIN weather w ON w.id = b.hotel_id AND w.wthr_date = b.srch_ci
  GROUP BY b.rid
)
SELECT year, hotel_id, count(*) AS bookings, count(*) FILTER (WHERE n_all > 0) AS matched,
       CAST(sum(n_warm) AS BIGINT) AS stays,
       CAST(coalesce(sum(n_warm) FILTER (WHERE duration IS NULL OR duration <= 0 OR duration >= 31), 0) AS BIGINT) AS erroneous
FROM per_row GROUP BY year, hotel_id"""

# ---- weather checks ----

WEATHER_DUPLICATES = _with(_WEATHER_CTES) + """
SELECT id, wthr_date, count(*) AS copies, count(DISTINCT avg_tmpr_c) AS distinct_temps
FROM weather WHERE id IS NOT NULL AND wthr_date IS NOT NULL
GROUP BY id, wthr_date HAVING count(*) >= 2"""

WEATHER_LATEST_PER_DAY = _with(_WEATHER_CTES) + """
SELECT id, wthr_date, avg_tmpr_c, timezone('UTC', "timestamp") AS "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY id, wthr_date
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM weather WHERE id IS NOT NULL AND wthr_date IS NOT NULL)
WHERE rn = 1"""

HOTEL_DIRECTORY = _with(_WEATHER_CTES) + """
SELECT id, name, country, city, address, longitude, latitude, geohash, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS messages
  FROM weather WHERE id IS NOT NULL)
WHERE rn = 1"""

WEATHER_DECODE_FAILURES = _with(_WEATHER_CTES) + """
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
         CASE WHEN v IS NULL THEN 'payload' WHEN id IS NULL THEN 'id' WHEN wthr_date IS NULL THEN 'date'
              WHEN avg_tmpr_c IS NULL THEN 'temperature' END AS reason
  FROM weather)
WHERE reason IS NOT NULL"""

LATE_WEATHER_MESSAGES = _with(_WEATHER_CTES) + f"""
SELECT "partition", "offset", id, wthr_date, lag_days FROM (
  SELECT "partition", "offset", id, wthr_date,
         CAST(CAST(timezone('UTC', "timestamp") AS DATE) - {_date('wthr_date')} AS INTEGER) AS lag_days
  FROM weather)
WHERE lag_days > 2"""

# ---- published documents ----

_DOC_CONTENT = f"hotelId, batchTimestamp, {_COUNTERS}, mostPopularStay"

INDEX_RETRY_DUPLICATES = f"""
SELECT {_DOC_CONTENT}, count(*) AS copies FROM preference_docs
GROUP BY {_DOC_CONTENT} HAVING count(*) >= 2"""

INDEX_LABEL_MIGRATION = f"""
SELECT doc_id, hotelId, mostPopularStay AS old_label, new_label,
       mostPopularStay IS DISTINCT FROM new_label AS changed
FROM (SELECT *, {_argmax()} AS new_label FROM preference_docs)"""

INDEX_CONSISTENCY_CHECK = f"""
SELECT doc_id, 'negative_counter' AS problem FROM preference_docs
WHERE least({_COUNTERS}) < 0
UNION ALL
SELECT doc_id, 'children_exceed_stays' FROM preference_docs
WHERE withChildren > erroneousData + shortStay + standartStay + standartExtendedStay + longStay
UNION ALL
SELECT doc_id, 'label_mismatch' FROM preference_docs
WHERE mostPopularStay IS DISTINCT FROM ({_argmax()}) AND mostPopularStay IS DISTINCT FROM ({_legacy()})
UNION ALL
SELECT doc_id, 'missing_timestamp' FROM preference_docs
WHERE batchTimestamp IS NULL OR NOT regexp_full_match(batchTimestamp, '-?[0-9]+')"""

_PAIR_NAMES = ", ".join(
    f"CASE WHEN a.{c} > b.{c} THEN '{c}' END"
    for c in ["withChildren", "erroneousData", "shortStay", "standartStay", "standartExtendedStay", "longStay"])

INDEX_COUNTER_REGRESSIONS = f"""
WITH d AS (
  SELECT *, withChildren + erroneousData + shortStay + standartStay + standartExtendedStay + longStay AS total
  FROM preference_docs
), named AS (
  SELECT a.hotelId, unnest([{_PAIR_NAMES}]) AS name
  FROM d a JOIN d b ON a.hotelId = b.hotelId AND a.total <= b.total
)
SELECT hotelId, list_sort(list(DISTINCT name)) AS counter_names
FROM named WHERE name IS NOT NULL GROUP BY hotelId"""

CURRENT_TOTALS_FROM_INDEX = f"""
SELECT hotelId, {_COUNTERS}, {_argmax()} AS mostPopularStay FROM (
  SELECT hotelId, max(withChildren) AS withChildren, max(erroneousData) AS erroneousData,
         max(shortStay) AS shortStay, max(standartStay) AS standartStay,
         max(standartExtendedStay) AS standartExtendedStay, max(longStay) AS longStay
  FROM preference_docs GROUP BY hotelId)"""

INDEX_RECONCILIATION = f"""
WITH published AS ({CURRENT_TOTALS_FROM_INDEX}), recomputed AS ({SEEDED_PREFERENCES})
""" + " UNION ALL ".join(f"""
SELECT hotelId, '{c}' AS counter, p.{c} AS published, r.{c} AS recomputed
FROM published p FULL JOIN recomputed r USING (hotelId)
WHERE p.{c} IS DISTINCT FROM r.{c}""" for c in (
    "withChildren", "erroneousData", "shortStay", "standartStay", "standartExtendedStay", "longStay"))

# ---- streams: their final state, the latest row of each hotel ----

STREAM_LEGACY_LABEL = _with(_WEATHER_CTES, _stays(2017), _counts("c", "stays_2017", True)) + f"""
SELECT hotelId, {_BUCKET} AS batchTimestamp, {_COUNTERS}, {_legacy()} AS mostPopularStay FROM c"""

# ---- queries of this library beyond the job itself ----

WEATHER_GAPS_PER_HOTEL = _with(_WEATHER_CTES) + f"""
SELECT id, min(d) AS first_day, max(d) AS last_day, count(*) AS days_with_weather,
       CAST(max(d) - min(d) + 1 - count(*) AS BIGINT) AS missing_days
FROM (SELECT DISTINCT id, {_date('wthr_date')} AS d FROM weather WHERE id IS NOT NULL)
WHERE d IS NOT NULL GROUP BY id"""

_MONTH_STAYS = f"""stays_month AS (
  SELECT strftime({_date('b.srch_ci')}, '%Y-%m') AS month, b.hotel_id, {_DURATION} AS duration, b.srch_children_cnt
  FROM bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date
  WHERE b.year = 2017 AND w.avg_tmpr_c > 0
)"""

MONTHLY_PREFERENCES = _with(_WEATHER_CTES, _MONTH_STAYS, _counts("c", "stays_month", True, keys="month, ")) + f"""
SELECT month, hotelId, {_COUNTERS}, {_argmax()} AS mostPopularStay FROM c"""

BOOKINGS_BEFORE_WEATHER = _with(_WEATHER_CTES) + """, first_message AS (
  SELECT id, wthr_date, min("timestamp") AS first_ts
  FROM weather WHERE id IS NOT NULL AND wthr_date IS NOT NULL GROUP BY id, wthr_date
)
SELECT b.hotel_id, count(*) AS matched_bookings,
       count(*) FILTER (WHERE epoch_us(f.first_ts)
                              > epoch_us(try_strptime(b.date_time, '%Y-%m-%d %H:%M:%S'))) AS weather_after_booking
FROM bookings b JOIN first_message f ON b.hotel_id = f.id AND b.srch_ci = f.wthr_date
WHERE b.year = 2017
GROUP BY b.hotel_id"""

SEED_ONLY_HOTELS = _with(_WEATHER_CTES, _stays(2016), _stays(2017), _counts("seed", "stays_2016", False)) + """
SELECT hotelId, erroneousData, shortStay, standartStay, standartExtendedStay, longStay FROM seed
WHERE hotelId NOT IN (SELECT hotel_id FROM stays_2017)"""

_ALL_STAYS_BY_DEGREE = f"""by_degree AS (
  SELECT CAST(floor(w.avg_tmpr_c) AS INTEGER) AS hotel_id, {_DURATION} AS duration, b.srch_children_cnt
  FROM bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date
  WHERE NOT isnan(w.avg_tmpr_c) AND floor(w.avg_tmpr_c) BETWEEN -2147483648 AND 2147483647
)"""

# Counted like hotels, with the degree in the place of the hotel.
STAYS_BY_TEMPERATURE = f"""SELECT CAST(hotelId AS INTEGER) AS degrees, * EXCLUDE (hotelId, batchTimestamp)
FROM ({_with(_WEATHER_CTES, _ALL_STAYS_BY_DEGREE, _counts("c", "by_degree", True)) + _finish("c")})"""

_LATEST_BOOKINGS = """latest AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY date_time DESC, year, hotel_id DESC NULLS LAST, srch_ci DESC NULLS LAST,
    srch_co DESC NULLS LAST, srch_children_cnt DESC NULLS LAST, srch_rm_cnt DESC NULLS LAST) = 1
)"""

PEAK_OCCUPANCY = _with(_LATEST_BOOKINGS, f"""nights AS (
  SELECT hotel_id, greatest(coalesce(srch_rm_cnt, 1), 1) AS rooms,
         unnest(generate_series({_date('srch_ci')}, {_date('srch_co')} - 1, INTERVAL 1 DAY)) AS night
  FROM latest b WHERE hotel_id IS NOT NULL AND {_DURATION} BETWEEN 1 AND 30
)""") + """
SELECT hotel_id, CAST(rooms AS BIGINT) AS peak_rooms, CAST(night AS DATE) AS peak_night
FROM (SELECT hotel_id, night, sum(rooms) AS rooms FROM nights GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY rooms DESC, night) = 1"""

_HOTEL = "name, country, city, address, longitude, latitude, geohash"

HOTEL_HISTORY = _with(_WEATHER_CTES, f"""steps AS (
  SELECT id, {_HOTEL}, timezone('UTC', "timestamp") AS sent, "partition", "offset",
         row({_HOTEL}) IS DISTINCT FROM lag(row({_HOTEL})) OVER o AS begins
  FROM weather WHERE id IS NOT NULL WINDOW o AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset")
), numbered AS (
  SELECT *, sum(CAST(begins AS BIGINT)) OVER (PARTITION BY id ORDER BY sent, "partition", "offset") AS version FROM steps
)""") + f"""
SELECT id, CAST(version AS BIGINT) AS version, min(sent) AS valid_from,
       lead(min(sent)) OVER (PARTITION BY id ORDER BY version) AS valid_to, {_HOTEL}, count(*) AS messages
FROM numbered GROUP BY id, version, {_HOTEL}"""

NEAREST_HOTEL_WEATHER = _with(_WEATHER_CTES, f"""places AS (
  SELECT id, radians(longitude) AS x, radians(latitude) AS y FROM (
    SELECT * FROM weather WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
), known AS (
  SELECT id, {_date('wthr_date')} AS day, avg_tmpr_c, x, y FROM weather JOIN places USING (id)
  WHERE isfinite(avg_tmpr_c) AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), gaps AS (
  SELECT DISTINCT places.id, {_date('srch_ci')} AS day, x, y FROM bookings JOIN places ON places.id = hotel_id
)""") + """
SELECT g.id AS hotel_id, g.day, k.id AS source_id,
       2 * 6371 * asin(least(1, sqrt(pow(sin((g.y - k.y) / 2), 2) + cos(g.y) * cos(k.y) * pow(sin((g.x - k.x) / 2), 2)))) AS distance_km,
       k.avg_tmpr_c
FROM gaps g JOIN known k ON g.day = k.day AND g.id != k.id
WHERE NOT EXISTS (SELECT 1 FROM known o WHERE o.id = g.id AND o.day = g.day)
QUALIFY row_number() OVER (PARTITION BY g.id, g.day ORDER BY distance_km, k.id) = 1"""

STREAM_WITH_WEATHER_REFRESH = _with(_WEATHER_CTES, f"""delivered AS (
  SELECT b.hotel_id, {_DURATION} AS duration, b.srch_children_cnt
  FROM daily_bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date AND w."timestamp" <= b.delivered_at
  WHERE w.avg_tmpr_c > 0
)""", _counts("c", "delivered", True)) + _finish("c")

_WEEK = f"({_date('b.srch_ci')} - CAST(isodow({_date('b.srch_ci')}) - 1 AS INTEGER))"

# Weeks close 21 days after their Monday; bookings delivered by then count.
STREAM_WEEKLY_PREFERENCES = _with(_WEATHER_CTES, f"""weekly AS (
  SELECT b.hotel_id, {_DURATION} AS duration, b.srch_children_cnt, {_WEEK} AS week_start
  FROM daily_bookings b JOIN weather w ON b.hotel_id = w.id AND b.srch_ci = w.wthr_date
  WHERE w.avg_tmpr_c > 0 AND epoch_us(b.delivered_at) < epoch_us(CAST({_WEEK} + 21 AS TIMESTAMP))
)""", _counts("c", "weekly", True, keys="week_start, ").replace("GROUP BY", "WHERE week_start IS NOT NULL GROUP BY")) + f"""
SELECT hotelId, week_start, {_COUNTERS}, {_argmax()} AS mostPopularStay FROM c
WHERE epoch_us(CAST(week_start + 21 AS TIMESTAMP)) <= (SELECT max(epoch_us(delivered_at)) FROM daily_bookings)"""
