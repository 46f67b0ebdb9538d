"""Shared pieces of the reference SQL (DuckDB dialect) that the jobs are tested against.

The SQL restates each job's definition over the raw exports, registered as
views under their export names; the test suite runs it in DuckDB and
compares the rows with the Spark job's.
"""

# Python's str.strip() white space: tab..carriage return, the information
# separators U+001C..U+001F, space, U+0085, no-break space, U+1680,
# U+2000..U+200A, line and paragraph separators, U+202F, U+205F, U+3000.
_WS_CODES = [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = " || ".join(f"chr({c})" for c in _WS_CODES)

CLEAN_CONTRACTS_CTE = f"""
clean AS (
  SELECT c.* FROM contracts c
  WHERE c.plan IS DISTINCT FROM 'staff'
    AND NOT EXISTS (SELECT 1 FROM cancellations x
                    WHERE x.contract_no = c.contract_no
                      AND trim(x.cancel_reason, {WHITE_SPACE}) = 'erroneous'))"""

LABELLED_CTE = CLEAN_CONTRACTS_CTE + """,
ordered AS (
  SELECT *,
    lead(contract_type) OVER w AS next_type,
    lead(status) OVER w AS next_status,
    count(*) OVER (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, contract_no
                   ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS has_next
  FROM clean
  WINDOW w AS (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, contract_no)),
labelled AS (
  SELECT * EXCLUDE (next_type, next_status, has_next),
    CAST(CASE WHEN customer_id IS NOT NULL AND has_next = 1 THEN
                CASE WHEN (status = 'closed' AND next_type IN ('renewal', 'update'))
                          OR next_status = 'not_started' THEN 1 ELSE 0 END
              WHEN status = 'active' THEN NULL ELSE 0 END AS INTEGER) AS label
  FROM ordered)"""

_CLOCK = "'([01]?[0-9]|2[0-3]):([0-5][0-9])'"


def _minutes(c: str) -> str:
    return f"(CAST(split_part({c}, ':', 1) AS INTEGER) * 60 + CAST(split_part({c}, ':', 2) AS INTEGER))"


SHORT_VISITS_CTE = f"""
short_kept AS (
  SELECT *, CAST((({_minutes('exit_clock')} - {_minutes('entry_clock')}) % 1440 + 1440) % 1440 AS INTEGER)
            AS stay_minutes
  FROM visits
  WHERE regexp_full_match(entry_clock, {_CLOCK}) AND regexp_full_match(exit_clock, {_CLOCK})
    AND (((({_minutes('exit_clock')} - {_minutes('entry_clock')}) % 1440) + 1440) % 1440) >= 15)"""

CLEAN_VISITS_CTE = SHORT_VISITS_CTE + """,
last_membership AS (
  SELECT customer_id, arg_max(membership, (entry_ts, membership)) AS last_m
  FROM short_kept WHERE customer_id IS NOT NULL AND membership IS NOT NULL GROUP BY customer_id),
filled AS (
  SELECT s.* EXCLUDE (membership),
         CASE WHEN s.membership IS NULL THEN l.last_m ELSE s.membership END AS membership
  FROM short_kept s LEFT JOIN last_membership l ON s.customer_id = l.customer_id),
members AS (
  SELECT *, strftime(exit_ts, '%H:%M:%S.%f') = '23:59:59.000000' AS sentinel,
         date_diff('microsecond', entry_ts, exit_ts) / 60000000.0 AS stay
  FROM filled WHERE membership IS NOT NULL AND membership <> '' AND membership <> 'staff'),
member_mean AS (
  SELECT customer_id, avg(CASE WHEN NOT coalesce(sentinel, false) AND exit_ts IS NOT NULL THEN stay END) AS mean_stay,
         count(*) AS n_rows
  FROM members WHERE customer_id IS NOT NULL GROUP BY customer_id),
fallback AS (
  SELECT sum(mean_stay * n_rows) / sum(n_rows) AS fb FROM member_mean WHERE mean_stay IS NOT NULL),
clean_visits AS (
  SELECT m.customer_id, m.membership, m.entry_ts,
         CASE WHEN coalesce(m.sentinel, false)
              THEN m.entry_ts + to_microseconds(CAST(round(coalesce(mm.mean_stay, f.fb) * 60000000) AS BIGINT))
              ELSE m.exit_ts END AS exit_ts,
         m.source_file
  FROM members m LEFT JOIN member_mean mm ON m.customer_id = mm.customer_id CROSS JOIN fallback f)"""

ENTITLED_DAYS_EXPR = """
  CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN NULL
       WHEN plan IN ('five_day_individual', 'five_day_family') THEN
         greatest(
           (5 * floor(date_diff('day', DATE '1970-01-05', CAST(end_ts AS DATE) + 1) / 7)
              + least(((date_diff('day', DATE '1970-01-05', CAST(end_ts AS DATE) + 1) % 7) + 7) % 7, 5))
           - (5 * floor(date_diff('day', DATE '1970-01-05', CAST(start_ts AS DATE)) / 7)
              + least(((date_diff('day', DATE '1970-01-05', CAST(start_ts AS DATE)) % 7) + 7) % 7, 5)), 0)
       ELSE floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0) END"""

USAGE_CTE = CLEAN_VISITS_CTE + "," + CLEAN_CONTRACTS_CTE + """,
usage AS (
  SELECT c.contract_no, c.plan, c.start_ts, c.end_ts,
         count(v.entry_ts) AS total_visits,
         count(CASE WHEN v.entry_ts >= c.end_ts - INTERVAL 30 DAY THEN 1 END) AS recent_visits
  FROM clean c LEFT JOIN clean_visits v
    ON v.customer_id = c.customer_id AND v.entry_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY c.contract_no, c.plan, c.start_ts, c.end_ts),
utilization AS (
  SELECT contract_no, total_visits, recent_visits,
         CASE WHEN (""" + ENTITLED_DAYS_EXPR + """) > 0
              THEN total_visits / (""" + ENTITLED_DAYS_EXPR + """) * 100.0 ELSE 0.0 END AS usage_pct,
         recent_visits / 30.0 * 100.0 AS recent_usage_pct
  FROM usage)"""

RECENT_BAND_EXPR = """
  CASE WHEN recent_usage_pct >= 0 AND recent_usage_pct <= 1 THEN '[0.00-1.00)'
       WHEN recent_usage_pct > 1 AND recent_usage_pct <= 30 THEN '[1.00-30.00)'
       WHEN recent_usage_pct > 30 AND recent_usage_pct <= 100 THEN '[30.00-100.00)' END"""

FIRST_MATCH_CTE = CLEAN_VISITS_CTE + "," + CLEAN_CONTRACTS_CTE + """,
vrow AS (SELECT row_number() OVER () AS vid, * FROM clean_visits),
fm AS (
  SELECT v.vid, arg_min(c.contract_no, (c.start_ts, c.contract_no)) AS contract_no
  FROM vrow v JOIN clean c ON v.customer_id = c.customer_id AND v.entry_ts BETWEEN c.start_ts AND c.end_ts
  GROUP BY v.vid),
first_matched AS (SELECT v.* EXCLUDE (vid), fm.contract_no FROM vrow v JOIN fm ON v.vid = fm.vid)"""


def _hhmm(total: str, count: str, scale: int = 1) -> str:
    d = f"({count} * {scale})"
    return (f"CASE WHEN {count} > 0 THEN printf('%02d:%02d', CAST({total} // ({d} * 60) AS INTEGER), "
            f"CAST(({total} % ({d} * 60)) // {d} AS INTEGER)) END")


PROFILE_CTE = FIRST_MATCH_CTE + f""",
clocks AS (
  SELECT contract_no, membership, entry_ts, hour(entry_ts) * 60 + minute(entry_ts) AS em,
         hour(exit_ts) * 60 + minute(exit_ts) AS xm,
         date_diff('microsecond', entry_ts, exit_ts) / 60000000.0 AS minutes
  FROM first_matched),
sums AS (
  SELECT contract_no, arg_min(membership, (entry_ts, membership)) AS membership,
         sum(em) AS se, count(em) AS ne, sum(xm) AS sx, count(xm) AS nx, sum(em + xm) AS sm, count(em + xm) AS nm,
         avg(minutes) AS avg_visit_minutes
  FROM clocks GROUP BY contract_no),
profile AS (
  SELECT contract_no, membership, {_hhmm('se', 'ne')} AS avg_entry_time, {_hhmm('sx', 'nx')} AS avg_exit_time,
         {_hhmm('sm', 'nm', 2)} AS avg_midpoint_time, avg_visit_minutes,
         CASE WHEN nm = 0 THEN 'Outside Defined Intervals'
              WHEN sm // (nm * 120) >= 6 AND sm // (nm * 120) < 11 THEN '6-11'
              WHEN sm // (nm * 120) >= 11 AND sm // (nm * 120) < 15 THEN '11-15'
              WHEN sm // (nm * 120) >= 15 AND sm // (nm * 120) < 19 THEN '15-19'
              WHEN sm // (nm * 120) >= 19 AND sm // (nm * 120) < 23 THEN '19-23'
              ELSE 'Outside Defined Intervals' END AS time_band
  FROM sums)"""

LONG_CLEAN_LEVELS = """
long_clean AS (
  SELECT contract_no, label, feature, level FROM (
    SELECT contract_no, label, plan, member_kind, contract_type, status, gender, lead_source FROM labelled)
  UNPIVOT (level FOR feature IN (plan, member_kind, contract_type, status, gender, lead_source)))"""

FEATURE_ORDER = """
CASE feature WHEN 'plan' THEN 0 WHEN 'member_kind' THEN 1 WHEN 'contract_type' THEN 2 WHEN 'status' THEN 3
             WHEN 'gender' THEN 4 WHEN 'lead_source' THEN 5 END"""

BASE_PROFILE_CTE = LONG_CLEAN_LEVELS + """,
rates AS (SELECT feature, level, count(*) AS n, avg(label) AS renewal_rate
          FROM long_clean WHERE label IS NOT NULL GROUP BY feature, level),
medians AS (SELECT feature, median(renewal_rate) AS med FROM rates GROUP BY feature),
base AS (
  SELECT r.feature,
         CASE WHEN arg_min(r.n, (round(abs(r.renewal_rate - m.med), 12), -r.n, r.level)) >= 500
              THEN arg_min(r.level, (round(abs(r.renewal_rate - m.med), 12), -r.n, r.level))
              ELSE arg_min(r.level, (-r.n, r.level)) END AS base_level
  FROM rates r JOIN medians m ON r.feature = m.feature GROUP BY r.feature)"""

CONTRACT_AGES_CTE = """
non_staff AS (SELECT * FROM contracts WHERE plan IS DISTINCT FROM 'staff'),
mean_birth AS (SELECT make_timestamp(CAST(round(avg(CAST(epoch_us(birth_ts) AS HUGEINT))) AS BIGINT)) AS mb
               FROM non_staff),""" + CLEAN_CONTRACTS_CTE + """,
aged AS (
  SELECT c.contract_no, c.member_kind,
         CAST(floor(floor(date_diff('microsecond', coalesce(c.birth_ts, m.mb), c.sale_ts) / 86400000000.0) / 365)
              AS BIGINT) AS age
  FROM clean c CROSS JOIN mean_birth m),
mean_age AS (SELECT avg(age) AS ma FROM aged),
ages AS (
  SELECT contract_no,
         CASE WHEN member_kind = 'individual' AND age < 18 THEN CAST(trunc(ma) AS BIGINT) ELSE age END AS age
  FROM aged CROSS JOIN mean_age)"""
