"""Reference SQL for the jobs, in DuckDB's dialect, used as an independent test.

Each constant is a complete query over views named ``sessions``, ``users``,
``flights``, ``hotels`` and ``campaign``.  They restate what each job returns
in plain SQL; they are not how the jobs run.  Engine differences are handled
here, on the SQL side: rounding goes through ``DECIMAL(38,9)``, months are
counted on the wall clock, Sunday is 0 in DuckDB, and conditional counts use
``FILTER`` so that an all-NULL predicate counts 0.
"""

from __future__ import annotations

import re

# Shared steps: join, cutoff, cohort, cleaning, per-row measures, reference time.
CHAIN = """
WITH joined AS (
  SELECT s.*,
    u.birthdate, u.gender, u.married, u.has_children, u.home_country, u.home_city,
    u.home_airport, u.home_airport_lat, u.home_airport_lon, u.sign_up_date,
    f.origin_airport, f.destination, f.destination_airport, f.seats, f.return_flight_booked,
    f.departure_time, f.return_time, f.checked_bags, f.trip_airline,
    f.destination_airport_lat, f.destination_airport_lon, f.base_fare_usd,
    h.hotel_name, h.nights, h.rooms, h.check_in_time, h.check_out_time,
    h.hotel_per_room_usd AS hotel_price_per_room_night_usd
  FROM sessions s
  LEFT JOIN users u ON s.user_id = u.user_id
  LEFT JOIN flights f ON s.trip_id = f.trip_id
  LEFT JOIN hotels h ON s.trip_id = h.trip_id
),
recent AS (
  SELECT * FROM joined WHERE session_start > TIMESTAMP '2023-01-04 00:00:00'
),
active AS (
  SELECT user_id, count(*)::BIGINT AS recent_rows FROM recent
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 7
),
cohort AS (
  SELECT * FROM recent WHERE user_id IN (SELECT user_id FROM active)
),
cleaned AS (
  SELECT *,
    coalesce(flight_booked, false) OR coalesce(hotel_booked, false) AS any_booking,
    CASE WHEN nights IS NULL THEN NULL
         WHEN nights > 0 THEN nights
         ELSE greatest(coalesce(date_diff('day', check_in_time::DATE, check_out_time::DATE), 1), 1)
    END::INTEGER AS nights_fixed
  FROM cohort
),
measured AS (
  SELECT *,
    flight_booked AND NOT cancellation AS fl,
    hotel_booked AND NOT cancellation AS ho,
    any_booking AND NOT cancellation AS bk,
    CASE WHEN flight_booked AND NOT cancellation THEN
      2 * 6371.0 * asin(CASE WHEN hav > 1.0 THEN 1.0 ELSE hav END)
    END AS trip_distance_km,
    CASE WHEN return_time > departure_time THEN
      ((floor(epoch(return_time)) - floor(epoch(departure_time))) / 86400.0)::DECIMAL(28,7)
    END AS trip_duration_days,
    coalesce(flight_discount_amount, 0) + coalesce(hotel_discount_amount, 0) AS total_discount_amount
  FROM (SELECT *, sqrt(
          pow(sin(radians(destination_airport_lat - home_airport_lat) / 2), 2)
          + cos(radians(home_airport_lat)) * cos(radians(destination_airport_lat))
            * pow(sin(radians(destination_airport_lon - home_airport_lon) / 2), 2)) AS hav
        FROM cleaned)
),
ref AS (SELECT max(session_start) AS ref_time FROM cohort)
"""


def _r(expr: str, places: int) -> str:
    return f"round(({expr})::DECIMAL(38,9), {places})::DOUBLE"


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE {_r(f'({num})::DOUBLE / ({den})', 3)} END"


def _mean(x: str, p: str) -> str:
    return _r(f"avg(CASE WHEN {p} THEN {x} END)", 2)


def _sod(t: str) -> str:
    return f"(hour({t}) * 3600 + minute({t}) * 60 + floor(second({t})))"


def _months(e: str, s: str) -> str:
    whole = f"(12 * (year({e}) - year({s})) + month({e}) - month({s}))"
    frac = f"round({whole} + ((day({e}) - day({s})) * 86400 + {_sod(e)} - {_sod(s)}) / 2678400.0, 8)"
    return (f"CASE WHEN day({e}) = day({s}) OR ({e}::DATE = last_day({e}::DATE) AND "
            f"{s}::DATE = last_day({s}::DATE)) THEN {whole}::DOUBLE ELSE {frac} END")


def _n(p: str) -> str:
    return f"count(*) FILTER (WHERE {p})"


_AGG = f"""
agg AS (
  SELECT user_id,
    count(*) AS n,
    sum(page_clicks) AS total_page_clicks,
    {_r('avg(page_clicks)', 2)} AS avg_page_clicks_per_session,
    {_n('trip_id IS NOT NULL')} AS trip_session_count,
    {_mean('page_clicks', 'trip_id IS NOT NULL')} AS avg_clicks_trip_sessions,
    {_n('fl')} AS fl_n, {_n('ho')} AS ho_n, {_n('bk')} AS bk_n, {_n('cancellation')} AS cx_n,
    {_n('fl AND hotel_booked')} AS fl_hotel, {_n('fl AND return_flight_booked')} AS fl_return,
    max(session_start) AS last_start, min(session_start) AS first_start,
    max(CASE WHEN bk THEN session_start END) AS last_bk, min(sign_up_date) AS sign_up,
    {_mean('base_fare_usd', 'fl')} AS avg_base_fare_usd,
    {_mean('hotel_price_per_room_night_usd', 'ho')} AS avg_hotel_price_per_room_night_usd,
    {_mean('nights', 'ho')} AS avg_nights,
    {_mean('nights_fixed', 'ho')} AS avg_nights_fixed,
    count(DISTINCT CASE WHEN fl THEN trip_airline END) AS unique_airlines_booked,
    {_r('avg(trip_distance_km)', 2)} AS avg_trip_distance_km,
    {_r('max(trip_distance_km)', 2)} AS max_trip_distance_km,
    {_r('sum(trip_distance_km)', 2)} AS total_trip_distance_km,
    round(avg(CASE WHEN fl THEN trip_duration_days END)::DECIMAL(38,9), 2)::DECIMAL(24,2) AS avg_trip_duration_days,
    round(max(CASE WHEN fl THEN trip_duration_days END), 2)::DECIMAL(24,2) AS max_trip_duration_days,
    count(DISTINCT CASE WHEN fl THEN destination END) AS unique_destinations_count,
    {_mean('hour(departure_time)', 'fl')} AS avg_departure_hour,
    {_n('fl AND dayofweek(departure_time) IN (0, 6)')} AS fl_weekend,
    {_mean('checked_bags', 'fl')} AS avg_checked_bags,
    {_mean('seats', 'fl')} AS avg_seats_booked,
    {_mean('rooms', 'ho')} AS avg_rooms_booked,
    {_n('flight_discount')} AS fd, {_n('hotel_discount')} AS hd,
    {_n('flight_discount AND fl')} AS fd_fl, {_n('hotel_discount AND ho')} AS hd_ho,
    {_mean('flight_discount_amount', 'flight_discount')} AS avg_flight_discount_amount,
    {_mean('hotel_discount_amount', 'hotel_discount')} AS avg_hotel_discount_amount,
    {_r('avg(total_discount_amount)', 2)} AS avg_total_discount_amount,
    max(birthdate) AS birth,
    max(gender) AS gender,
    bool_or(coalesce(married, false)) AS married,
    bool_or(coalesce(has_children, false)) AS has_children,
    max(home_country) AS home_country, max(home_city) AS home_city, max(home_airport) AS home_airport
  FROM measured WHERE user_id IS NOT NULL GROUP BY user_id
)"""

_TENURE = _months("ref_time", "sign_up::TIMESTAMP")

USER_FEATURES = CHAIN + "," + _AGG + f"""
SELECT user_id,
  n::BIGINT AS total_sessions, total_page_clicks::BIGINT AS total_page_clicks,
  avg_page_clicks_per_session, trip_session_count::BIGINT AS trip_session_count,
  {_rate('trip_session_count', 'n')} AS trip_sessions_share, avg_clicks_trip_sessions,
  fl_n::BIGINT AS completed_flight_bookings, ho_n::BIGINT AS completed_hotel_bookings,
  bk_n::BIGINT AS completed_any_bookings, cx_n::BIGINT AS cancellation_count,
  {_rate('fl_n', 'n')} AS flight_booking_rate, {_rate('ho_n', 'n')} AS hotel_booking_rate,
  {_rate('bk_n', 'n')} AS overall_booking_rate, {_rate('cx_n', 'n')} AS cancellation_rate,
  {_rate('fl_hotel', 'fl_n')} AS hotel_attach_rate,
  {_rate('fl_return', 'fl_n')} AS return_flight_booking_rate,
  date_diff('day', last_start::DATE, ref_time::DATE)::INTEGER AS days_since_last_session,
  date_diff('day', last_bk::DATE, ref_time::DATE)::INTEGER AS days_since_last_booking,
  date_diff('day', first_start::DATE, last_start::DATE)::INTEGER AS active_span_days,
  floor({_TENURE})::BIGINT AS customer_age_months,
  CASE WHEN {_TENURE} = 0 THEN NULL ELSE {_r(f'n / ({_TENURE})', 2)} END AS sessions_per_month,
  CASE WHEN {_TENURE} = 0 THEN NULL ELSE {_r(f'bk_n / ({_TENURE})', 2)} END AS bookings_per_month,
  avg_base_fare_usd, avg_hotel_price_per_room_night_usd, avg_nights, avg_nights_fixed,
  unique_airlines_booked::BIGINT AS unique_airlines_booked,
  avg_trip_distance_km, max_trip_distance_km, total_trip_distance_km,
  avg_trip_duration_days, max_trip_duration_days,
  unique_destinations_count::BIGINT AS unique_destinations_count,
  avg_departure_hour, {_rate('fl_weekend', 'fl_n')} AS weekend_trip_share,
  avg_checked_bags, avg_seats_booked, avg_rooms_booked,
  {_rate('fd', 'n')} AS flight_discount_seen_rate, {_rate('hd', 'n')} AS hotel_discount_seen_rate,
  {_rate('fd_fl', 'fd')} AS flight_discount_booking_rate,
  {_rate('hd_ho', 'hd')} AS hotel_discount_booking_rate,
  avg_flight_discount_amount, avg_hotel_discount_amount, avg_total_discount_amount,
  floor({_months('ref_time', 'birth::TIMESTAMP')} / 12)::BIGINT AS age_at_dataset_end,
  gender, married, has_children, home_country, home_city, home_airport
FROM agg CROSS JOIN ref
"""

SESSIONS_JOINED = CHAIN + "SELECT * FROM joined"
RECENT_SESSIONS = CHAIN + "SELECT * FROM recent"
ACTIVE_USERS = CHAIN + "SELECT user_id, recent_rows FROM active"
ACTIVE_COHORT = CHAIN + "SELECT * FROM cohort"
REFERENCE_TIME = CHAIN + "SELECT ref_time FROM ref"
SESSIONS_CLEANED = CHAIN + "SELECT * FROM cleaned"
SESSION_MEASURES = CHAIN + """
SELECT session_id, user_id, trip_id, trip_distance_km, trip_duration_days, total_discount_amount
FROM measured"""

_PROFILE = ("overall_booking_rate", "flight_booking_rate", "hotel_booking_rate", "cancellation_rate",
            "hotel_attach_rate", "flight_discount_booking_rate", "hotel_discount_booking_rate",
            "avg_checked_bags", "avg_nights", "unique_destinations_count")

# Features computed as in USER_FEATURES, as a named step for the later queries.
FEATURE_CHAIN = USER_FEATURES.replace(
    "\nSELECT user_id,\n  n::BIGINT AS total_sessions", "\n, uf AS (SELECT user_id,\n  n::BIGINT AS total_sessions", 1
) + ")\n"

_LONG = " UNION ALL ".join(
    f"SELECT user_id, '{c}' AS feature_name, {c}::DOUBLE AS feature_value FROM uf WHERE {c} IS NOT NULL"
    for c in _PROFILE)

RANK_CHAIN = FEATURE_CHAIN + f""", long AS ({_LONG}),
ranks AS (
  SELECT user_id, feature_name, feature_value,
    (2 * (rank() OVER (PARTITION BY feature_name ORDER BY feature_value) - 1)
      + count(*) OVER (PARTITION BY feature_name, feature_value) + 1)
      / (2.0 * count(*) OVER (PARTITION BY feature_name)) AS pct_rank,
    (2 * (count(*) OVER (PARTITION BY feature_name) + 1)
      - (2 * (rank() OVER (PARTITION BY feature_name ORDER BY feature_value) - 1)
         + count(*) OVER (PARTITION BY feature_name, feature_value) + 1))
      / (2.0 * count(*) OVER (PARTITION BY feature_name)) AS pct_desc
  FROM long
)"""

PERCENTILE_RANKS = RANK_CHAIN + "\nSELECT user_id, feature_name, feature_value, pct_rank FROM ranks"


def _pct(feature: str, desc: bool = False) -> str:
    col = "pct_desc" if desc else "pct_rank"
    return f"coalesce(max(CASE WHEN feature_name = '{feature}' THEN {col} END), 0)"


# The perk-fit recipe: weighted mean of ranks; a negative weight ranks descending.
_RECIPE = {
    "exclusive_discounts": (("flight_discount_booking_rate", 2), ("hotel_discount_booking_rate", 2)),
    "free_checked_bag": (("avg_checked_bags", 2), ("flight_booking_rate", 1), ("unique_destinations_count", 1)),
    "no_cancellation_fees": (("cancellation_rate", 2), ("overall_booking_rate", -2)),
    "free_hotel_meal": (("hotel_booking_rate", 2), ("avg_nights", 2)),
    "free_hotel_night_with_flight": (("hotel_attach_rate", 2), ("overall_booking_rate", 2)),
}
_CATALOGUE = (
    ("exclusive_discounts", "Price-Sensitive Users", "Exclusive Discounts", 1),
    ("free_checked_bag", "Baggage-Heavy Travelers", "Free Checked Bag", 2),
    ("no_cancellation_fees", "Flexibility-Seeking Travelers", "No Cancellation Fees", 3),
    ("free_hotel_meal", "Hotel-Oriented Users", "Free Hotel Meal", 4),
    ("free_hotel_night_with_flight", "Bundled Travelers", "1 Free Hotel Night (with flight)", 5),
)


def _score(key: str) -> str:
    parts = [f"{_pct(f, w < 0)} * {abs(w)}" for f, w in _RECIPE[key]]
    total = sum(abs(w) for _, w in _RECIPE[key])
    return f"({' + '.join(parts)}) / {float(total)}"


_SCORES = ",\n    ".join(f"{_score(k)} AS score_{k}" for k, *_ in _CATALOGUE)
_CASES = " ".join(f"WHEN '{k}' THEN '{label}'" for k, label, _, _ in _CATALOGUE)
_PERKS = " ".join(f"WHEN '{k}' THEN '{perk}'" for k, _, perk, _ in _CATALOGUE)

ASSIGNMENT_CHAIN = RANK_CHAIN + f""",
scores AS (
  SELECT uf.user_id,
    {_SCORES}
  FROM uf LEFT JOIN ranks r ON uf.user_id = r.user_id
  GROUP BY uf.user_id
),
candidates AS (
  SELECT user_id, c.k, c.s, c.p FROM scores,
  LATERAL (VALUES {', '.join(f"('{k}', score_{k}, {p})" for k, _, _, p in _CATALOGUE)}) AS c(k, s, p)
),
best AS (
  SELECT user_id, k AS rule_based_segment FROM (
    SELECT user_id, k, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, p ASC) AS pos
    FROM candidates) WHERE pos = 1
),
assignment AS (
  SELECT s.*, b.rule_based_segment,
    CASE b.rule_based_segment {_CASES} END AS segment_label,
    CASE b.rule_based_segment {_PERKS} END AS assigned_perk
  FROM scores s JOIN best b ON s.user_id = b.user_id
)"""

PERK_SCORES = ASSIGNMENT_CHAIN + "\nSELECT " + ", ".join(
    ["user_id"] + [f"score_{k}" for k, *_ in _CATALOGUE]) + " FROM scores"
USER_PERK_ASSIGNMENT = ASSIGNMENT_CHAIN + "\nSELECT * FROM assignment"
SEGMENT_SUMMARY = ASSIGNMENT_CHAIN + """
SELECT rule_based_segment, segment_label, assigned_perk, count(*)::BIGINT AS user_count,
  round((100.0 * count(*) / sum(count(*)) OVER ())::DECIMAL(38,9), 1)::DOUBLE AS user_share_pct
FROM assignment GROUP BY ALL"""
SEGMENT_PROFILE = ASSIGNMENT_CHAIN + "\nSELECT a.rule_based_segment, " + ", ".join(
    f"round(avg(uf.{c})::DECIMAL(38,9), 2)::DOUBLE AS {c}" for c in _PROFILE
) + "\nFROM assignment a JOIN uf ON a.user_id = uf.user_id GROUP BY a.rule_based_segment"

COHORT_FUNNEL = CHAIN + """
SELECT 1 AS stage_order, 'sessions' AS stage, count(*)::BIGINT AS row_count, count(DISTINCT user_id)::BIGINT AS user_count FROM sessions
UNION ALL SELECT 2, 'joined', count(*), count(DISTINCT user_id) FROM joined
UNION ALL SELECT 3, 'recent', count(*), count(DISTINCT user_id) FROM recent
UNION ALL SELECT 4, 'cohort', count(*), count(DISTINCT user_id) FROM cohort"""

_RULES = (
    ("nights_not_positive", "nights <= 0"),
    ("checkout_not_after_checkin", "check_out_time <= check_in_time"),
    ("return_not_after_departure", "return_time <= departure_time"),
    ("booking_without_trip", "(flight_booked OR hotel_booked) AND trip_id IS NULL"),
    ("discount_without_amount", "(flight_discount AND flight_discount_amount IS NULL) OR "
                                "(hotel_discount AND hotel_discount_amount IS NULL)"),
    ("quantity_not_positive", "seats <= 0 OR rooms <= 0"),
    ("negative_price", "base_fare_usd < 0 OR hotel_price_per_room_night_usd < 0"),
    ("flight_missing_coordinate", "flight_booked AND (home_airport_lat IS NULL OR home_airport_lon IS NULL "
                                  "OR destination_airport_lat IS NULL OR destination_airport_lon IS NULL)"),
)
BOOKING_VALIDATION = CHAIN + "\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS rule, (count(*) FILTER (WHERE {pred}))::BIGINT AS violations, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {pred}))::DOUBLE / count(*) END AS share "
    f"FROM cohort" for name, pred in _RULES)

DISCOUNT_CONVERSION = CHAIN + """,
rows AS (
  SELECT 'flight' AS product, flight_discount AS offered, fl AS converted FROM measured
  UNION ALL SELECT 'hotel', hotel_discount, ho FROM measured
),
per AS (
  SELECT product, offered, count(*)::BIGINT AS sessions, (count(*) FILTER (WHERE converted))::BIGINT AS conversions,
    (count(*) FILTER (WHERE converted))::DOUBLE / count(*) AS conversion_rate
  FROM rows WHERE offered IS NOT NULL GROUP BY product, offered
)
SELECT *, max(CASE WHEN offered THEN conversion_rate END) OVER (PARTITION BY product)
        - max(CASE WHEN NOT offered THEN conversion_rate END) OVER (PARTITION BY product) AS uplift
FROM per"""

CLICK_CONVERSION = CHAIN + """
SELECT CASE WHEN page_clicks <= 5 THEN '0-5' WHEN page_clicks <= 10 THEN '6-10' WHEN page_clicks <= 20 THEN '11-20'
            WHEN page_clicks <= 40 THEN '21-40' ELSE '41+' END AS click_band,
  (CASE WHEN page_clicks <= 5 THEN 1 WHEN page_clicks <= 10 THEN 2 WHEN page_clicks <= 20 THEN 3
        WHEN page_clicks <= 40 THEN 4 ELSE 5 END)::INTEGER AS band_order,
  count(*)::BIGINT AS sessions, (count(*) FILTER (WHERE bk))::BIGINT AS bookings,
  (count(*) FILTER (WHERE bk))::DOUBLE / count(*) AS booking_rate
FROM measured WHERE page_clicks IS NOT NULL GROUP BY ALL"""

_TYPE = """CASE WHEN coalesce(flight_booked, false) AND coalesce(hotel_booked, false) THEN 'bundled'
  WHEN coalesce(flight_booked, false) THEN 'flight_only' WHEN coalesce(hotel_booked, false) THEN 'hotel_only'
  ELSE 'none' END"""

CANCELLATIONS_BY_TYPE = CHAIN + f"""
SELECT {_TYPE} AS booking_type, count(*)::BIGINT AS sessions,
  (count(*) FILTER (WHERE cancellation))::BIGINT AS cancellations,
  (count(*) FILTER (WHERE cancellation))::DOUBLE / count(*) AS cancellation_share
FROM measured GROUP BY ALL"""

BOOKING_MIX = CHAIN + f"""
SELECT {_TYPE} AS booking_type, count(*)::BIGINT AS bookings,
  round((100.0 * count(*) / sum(count(*)) OVER ())::DECIMAL(38,9), 1)::DOUBLE AS share_pct
FROM measured WHERE bk GROUP BY ALL"""

MONTHLY_ACTIVITY = """
SELECT date_trunc('month', session_start)::DATE AS month,
  count(DISTINCT session_id)::BIGINT AS sessions,
  count(DISTINCT user_id)::BIGINT AS users,
  count(DISTINCT CASE WHEN (coalesce(flight_booked, false) OR coalesce(hotel_booked, false))
                      AND cancellation = false THEN session_id END)::BIGINT AS booking_sessions,
  count(DISTINCT CASE WHEN cancellation THEN session_id END)::BIGINT AS cancellation_sessions
FROM sessions GROUP BY ALL"""

_CANCELLED = "(SELECT DISTINCT trip_id FROM sessions WHERE cancellation AND trip_id IS NOT NULL)"

ROUTE_DEMAND = f"""
SELECT origin_airport, destination_airport, count(DISTINCT f.trip_id)::BIGINT AS trips,
  sum(seats)::BIGINT AS seats, avg(base_fare_usd) AS avg_base_fare_usd,
  count(DISTINCT CASE WHEN c.trip_id IS NOT NULL THEN f.trip_id END)::BIGINT AS cancelled_trips
FROM (SELECT DISTINCT * FROM flights) f LEFT JOIN {_CANCELLED} c ON f.trip_id = c.trip_id
GROUP BY ALL"""

_KEY = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

AIRLINE_SHARE = f"""
WITH r AS (
  SELECT date_trunc('month', departure_time)::DATE AS month, {_KEY.format('trip_airline')} AS airline, trip_id
  FROM flights WHERE departure_time IS NOT NULL
)
SELECT a.month, a.airline, a.trips, a.trips::DOUBLE / m.n AS share FROM
  (SELECT month, airline, count(DISTINCT trip_id)::BIGINT AS trips FROM r GROUP BY ALL) a
  JOIN (SELECT month, count(DISTINCT trip_id) AS n FROM r GROUP BY ALL) m ON a.month = m.month"""

HOTEL_DEMAND = f"""
SELECT {_KEY.format('hotel_name')} AS hotel, count(DISTINCT h.trip_id)::BIGINT AS stays,
  sum(rooms)::BIGINT AS rooms, avg(CASE WHEN nights > 0 THEN nights END) AS avg_positive_nights,
  avg(hotel_per_room_usd) AS avg_price_usd,
  count(DISTINCT CASE WHEN c.trip_id IS NOT NULL THEN h.trip_id END)::BIGINT AS cancelled_stays
FROM (SELECT DISTINCT * FROM hotels) h LEFT JOIN {_CANCELLED} c ON h.trip_id = c.trip_id
GROUP BY ALL"""


def _dups(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
  count(*)::BIGINT AS repeated_keys, coalesce(sum(rows - 1), 0)::BIGINT AS extra_rows,
  (count(*) FILTER (WHERE variants > 1))::BIGINT AS conflicting_keys
FROM (SELECT {key}, sum(c) AS rows, count(*) AS variants
      FROM (SELECT *, count(*) AS c FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) v
      GROUP BY {key} HAVING sum(c) > 1)"""


JOIN_KEY_DUPLICATES = "\nUNION ALL ".join(
    _dups(t, k) for t, k in (("sessions", "session_id"), ("users", "user_id"),
                             ("flights", "trip_id"), ("hotels", "trip_id")))

ORPHAN_KEYS = """
SELECT 'session_user' AS "check", count(*)::BIGINT AS orphans FROM sessions s
  WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'session_trip', count(*) FROM sessions s
  WHERE s.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.trip_id = s.trip_id)
  AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.trip_id = s.trip_id)
UNION ALL SELECT 'flight_trip', count(*) FROM flights f
  WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.trip_id = f.trip_id)
UNION ALL SELECT 'hotel_trip', count(*) FROM hotels h
  WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.trip_id = h.trip_id)"""

_SENS = " UNION ALL ".join(
    f"SELECT DATE '{c}' AS cutoff, {m} AS more_than" for c in ("2022-10-01", "2023-01-04", "2023-04-01")
    for m in (3, 5, 7, 9, 11))

COHORT_SENSITIVITY = CHAIN + f""",
rules AS ({_SENS}),
per_user AS (
  SELECT r.cutoff, r.more_than, j.user_id, count(*) AS n
  FROM rules r JOIN joined j ON j.session_start > r.cutoff::TIMESTAMP AND j.user_id IS NOT NULL
  GROUP BY ALL
)
SELECT r.cutoff, r.more_than::INTEGER AS more_than,
  (count(p.user_id) FILTER (WHERE p.n > r.more_than))::BIGINT AS users,
  coalesce(sum(p.n) FILTER (WHERE p.n > r.more_than), 0)::BIGINT AS session_rows
FROM rules r LEFT JOIN per_user p ON p.cutoff = r.cutoff AND p.more_than = r.more_than
GROUP BY r.cutoff, r.more_than"""


STREAMING_ACTIVE_COHORT = ACTIVE_USERS
STREAMING_USER_FEATURES = USER_FEATURES
STREAMING_SESSION_DEDUP = "SELECT DISTINCT ON (session_id) * FROM sessions"
STREAMING_DAILY_CONVERSION = """
SELECT session_start::DATE AS day, count(DISTINCT session_id)::BIGINT AS sessions,
  count(DISTINCT CASE WHEN (coalesce(flight_booked, false) OR coalesce(hotel_booked, false))
                      AND cancellation = false THEN session_id END)::BIGINT AS booking_sessions,
  count(DISTINCT CASE WHEN cancellation THEN session_id END)::BIGINT AS cancellation_sessions,
  count(DISTINCT CASE WHEN (coalesce(flight_booked, false) OR coalesce(hotel_booked, false))
                      AND cancellation = false THEN session_id END)::DOUBLE
    / count(DISTINCT session_id) AS booking_rate
FROM sessions GROUP BY ALL"""

_FAMILIES = {
    "engagement": ("total_sessions", "total_page_clicks", "avg_page_clicks_per_session", "trip_session_count",
                   "trip_sessions_share", "avg_clicks_trip_sessions"),
    "conversion": ("completed_flight_bookings", "completed_hotel_bookings", "completed_any_bookings",
                   "cancellation_count", "flight_booking_rate", "hotel_booking_rate", "overall_booking_rate",
                   "cancellation_rate", "hotel_attach_rate", "return_flight_booking_rate"),
    "recency": ("days_since_last_session", "days_since_last_booking", "active_span_days", "customer_age_months",
                "sessions_per_month", "bookings_per_month"),
    "spend": ("avg_base_fare_usd", "avg_hotel_price_per_room_night_usd", "avg_nights", "avg_nights_fixed",
              "unique_airlines_booked"),
    "distance": ("avg_trip_distance_km", "max_trip_distance_km", "total_trip_distance_km"),
    "trips": ("avg_trip_duration_days", "max_trip_duration_days", "unique_destinations_count",
              "avg_departure_hour", "weekend_trip_share", "avg_checked_bags", "avg_seats_booked",
              "avg_rooms_booked"),
    "discounts": ("flight_discount_seen_rate", "hotel_discount_seen_rate", "flight_discount_booking_rate",
                  "hotel_discount_booking_rate", "avg_flight_discount_amount", "avg_hotel_discount_amount",
                  "avg_total_discount_amount"),
    "demographics": ("age_at_dataset_end", "gender", "married", "has_children", "home_country", "home_city",
                     "home_airport"),
}
_ALL_FEATURES = tuple(c for fam in _FAMILIES.values() for c in fam)
_TEXT_OR_FLAG = ("gender", "married", "has_children", "home_country", "home_city", "home_airport")
_NUMERIC = tuple(c for c in _ALL_FEATURES if c not in _TEXT_OR_FLAG)


def _family_sql(family: str) -> str:
    return FEATURE_CHAIN + f"SELECT user_id, {', '.join(_FAMILIES[family])} FROM uf"


FEATURES_ENGAGEMENT = _family_sql("engagement")
FEATURES_CONVERSION = _family_sql("conversion")
FEATURES_RECENCY = _family_sql("recency")
FEATURES_SPEND = _family_sql("spend")
FEATURES_DISTANCE = _family_sql("distance")
FEATURES_TRIPS = _family_sql("trips")
FEATURES_DISCOUNTS = _family_sql("discounts")
FEATURES_DEMOGRAPHICS = _family_sql("demographics")
ACTIVE_BOOKING_RATE = FEATURE_CHAIN + \
    "SELECT user_id, total_sessions, completed_any_bookings, overall_booking_rate FROM uf"

FEATURE_COVERAGE = FEATURE_CHAIN + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature_name, (count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS null_users, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) END "
    f"AS null_share, count(DISTINCT {c})::BIGINT AS distinct_values FROM uf" for c in _ALL_FEATURES)

FEATURE_SIGNALS = FEATURE_CHAIN + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature_name, count({c})::BIGINT AS users, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, quantile_cont({c}::DOUBLE, 0.25) AS q1, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS median, quantile_cont({c}::DOUBLE, 0.75) AS q3, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND overall_booking_rate IS NOT NULL) < 2 THEN NULL "
    f"WHEN var_pop({c}::DOUBLE) FILTER (WHERE overall_booking_rate IS NOT NULL) = 0 "
    f"OR var_pop(overall_booking_rate) FILTER (WHERE {c} IS NOT NULL) = 0 THEN NULL "
    f"ELSE corr({c}::DOUBLE, overall_booking_rate) END AS corr_with_booking_rate FROM uf" for c in _NUMERIC)

_PAIRS = [(a, b) for i, a in enumerate(sorted(_PROFILE)) for b in sorted(_PROFILE)[i + 1:]]
FEATURE_CORRELATIONS = FEATURE_CHAIN + "\nUNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL))::BIGINT AS users, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL "
    f"WHEN var_pop({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) = 0 "
    f"OR var_pop({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
    f"ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS correlation FROM uf" for a, b in _PAIRS)

_SEGMENTED = ASSIGNMENT_CHAIN + ", seg AS (SELECT uf.*, a.rule_based_segment FROM uf JOIN assignment a " \
                                "ON uf.user_id = a.user_id)\n"

SEGMENT_FEATURE_MEANS = _SEGMENTED + "\nUNION ALL ".join(
    f"SELECT rule_based_segment, '{c}' AS feature_name, count({c})::BIGINT AS users_with_value, "
    f"avg({c}::DOUBLE) AS mean_value FROM seg GROUP BY rule_based_segment" for c in _NUMERIC)

SEGMENT_DEMOGRAPHICS = _SEGMENTED + """
SELECT rule_based_segment, count(*)::BIGINT AS users, avg(age_at_dataset_end) AS avg_age,
  (count(*) FILTER (WHERE lower(gender) = 'f'))::DOUBLE / count(*) AS female_share,
  (count(*) FILTER (WHERE married))::DOUBLE / count(*) AS married_share,
  (count(*) FILTER (WHERE has_children))::DOUBLE / count(*) AS children_share
FROM seg GROUP BY rule_based_segment"""

SEGMENT_BY_COUNTRY = _SEGMENTED + f"""
SELECT country, rule_based_segment, count(*)::BIGINT AS users,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY country) AS share_of_country
FROM (SELECT {_KEY.format('home_country')} AS country, rule_based_segment FROM seg)
GROUP BY country, rule_based_segment"""

PERK_MARGIN = ASSIGNMENT_CHAIN + """,
ordered AS (
  SELECT user_id, k, s, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, p ASC) AS pos FROM candidates
)
SELECT a.user_id, a.k AS best_segment, a.s AS best_score, b.k AS runner_up_segment, b.s AS runner_up_score,
  a.s - b.s AS margin
FROM ordered a JOIN ordered b ON a.user_id = b.user_id AND a.pos = 1 AND b.pos = 2"""

TOP_PERK_CANDIDATES = ASSIGNMENT_CHAIN + """
SELECT k AS rule_based_segment, pos::INTEGER AS rank, user_id, s AS score FROM (
  SELECT k, user_id, s, row_number() OVER (PARTITION BY k ORDER BY s DESC, user_id ASC) AS pos FROM candidates)
WHERE pos <= 100"""

SEGMENTATION_RUN = SEGMENT_SUMMARY

CLUSTERING_FEATURES = FEATURE_CHAIN + ", filled AS (SELECT user_id, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM uf), 0) AS {c}" for c in _PROFILE
) + " FROM uf)\nSELECT user_id, " + ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () "
    f"ELSE 0.0 END AS {c}" for c in _PROFILE) + " FROM filled"

CAMPAIGN_READOUT = ASSIGNMENT_CHAIN + """,
c AS (SELECT DISTINCT * FROM campaign),
tagged AS (
  SELECT c.*, coalesce(a.rule_based_segment, 'unassigned') AS segment FROM c
  LEFT JOIN assignment a ON c.user_id = a.user_id
  UNION ALL SELECT c.*, 'all' FROM c
),
per AS (
  SELECT segment, arm, count(*)::BIGINT AS users,
    (count(*) FILTER (WHERE email_opened))::DOUBLE / nullif(count(email_opened), 0) AS open_rate,
    (count(*) FILTER (WHERE perk_signed_up))::DOUBLE / nullif(count(perk_signed_up), 0) AS signup_rate,
    coalesce(sum(revenue_usd), 0) AS revenue_usd, coalesce(sum(cost_usd), 0) AS cost_usd
  FROM tagged GROUP BY segment, arm
)
SELECT *, (revenue_usd - cost_usd) / nullif(cost_usd, 0) AS roi,
  max(CASE WHEN arm = 'treatment' THEN (revenue_usd - cost_usd) / nullif(cost_usd, 0) END) OVER (PARTITION BY segment)
  - max(CASE WHEN arm = 'control' THEN (revenue_usd - cost_usd) / nullif(cost_usd, 0) END) OVER (PARTITION BY segment)
  AS incremental_roi
FROM per"""

PROCESSED_EXPORTS = FEATURE_CHAIN + """
SELECT 'cleaned' AS dataset, (SELECT count(*) FROM cleaned)::BIGINT AS row_count, 43 AS column_count
UNION ALL SELECT 'features', (SELECT count(*) FROM uf)::BIGINT, 53"""

COHORT_RETENTION = """
WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', session_start)::DATE AS month FROM sessions
  WHERE user_id IS NOT NULL AND session_start IS NOT NULL
),
f AS (SELECT user_id, min(month) AS first_month FROM m GROUP BY user_id),
sizes AS (SELECT first_month, count(*) AS cohort_users FROM f GROUP BY first_month)
SELECT f.first_month,
  ((year(m.month) - year(f.first_month)) * 12 + month(m.month) - month(f.first_month))::INTEGER AS months_since,
  s.cohort_users::BIGINT AS cohort_users, count(*)::BIGINT AS active_users,
  count(*)::DOUBLE / s.cohort_users AS retention
FROM m JOIN f ON m.user_id = f.user_id JOIN sizes s ON s.first_month = f.first_month
GROUP BY f.first_month, months_since, s.cohort_users"""


def _early_steps(chain: str, split: str) -> str:
    """The chain's steps over sessions before ``split``, each step renamed with an ``e_`` prefix."""
    steps = re.findall(r"(?:WITH|,)\s*([a-z_]+) AS \(", chain)
    early = chain.replace("FROM sessions s", f"FROM (SELECT * FROM sessions WHERE session_start < TIMESTAMP '{split}') s")
    for step in steps:
        early = re.sub(rf"\b{step}\b", f"e_{step}", early)
    return early.replace("WITH e_joined AS (", "e_joined AS (", 1)


ASSIGNMENT_STABILITY = ASSIGNMENT_CHAIN + ",\n" + _early_steps(ASSIGNMENT_CHAIN, "2023-05-01 00:00:00") + """
SELECT e.rule_based_segment AS early_segment, f.rule_based_segment AS full_segment, count(*)::BIGINT AS users
FROM e_assignment e JOIN assignment f ON e.user_id = f.user_id
GROUP BY e.rule_based_segment, f.rule_based_segment"""
