"""Reference SQL (DuckDB) for the ad queries, over the raw tables as views.

Each statement restates one query's result from the raw ``ad_campaigns``,
``ad_users`` and ``ad_events`` tables, independently of the Spark code: the
loading rules (distinct lines, first line per key wins, orphan and untimed
impressions rejected) are spelled out again in the shared ``LOADED`` CTEs.
Rounding is done in integer arithmetic so that it is exact half-up, as in
the Spark code; DuckDB would divide decimals as doubles.
"""

from __future__ import annotations


def half_up(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero to an integer; NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) END)"
    )


def pct2(n: str, d: str) -> str:
    """100 * n / d for whole numbers, half up to 2 places, as DOUBLE."""
    return f"(CAST({half_up(f'10000 * ({n})', d)} AS DOUBLE) / 100)"


def cents_to_decimal(cents: str) -> str:
    return f"CAST(CAST({cents} AS DOUBLE) / 100 AS DECIMAL(38,2))"


# Fixed code lists: location, interest and device names with their codes.
CODE_LISTS = """
location_codes(name, id) AS (VALUES ('UK', 1), ('USA', 2), ('Germany', 3), ('Australia', 4), ('India', 5)),
interest_codes(name, id) AS (VALUES ('Fashion', 1), ('Gaming', 2), ('Travel', 3), ('Education', 4),
    ('Technology', 5), ('Health', 6), ('Finance', 7), ('Sports', 8)),
device_codes(name, id) AS (VALUES ('Mobile', 1), ('Desktop', 2), ('Tablet', 3))
"""

LOADED = f"""
WITH {CODE_LISTS},
c_lines AS (SELECT DISTINCT * FROM ad_campaigns),
advertisers AS (
    SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS advertiser_id, advertiser_name
    FROM (SELECT advertiser_name, min(line_no) AS first_line FROM ad_campaigns
          WHERE advertiser_name IS NOT NULL GROUP BY advertiser_name)
),
campaign_lines AS (
    SELECT c.line_no, c.campaign_id, a.advertiser_id, c.campaign_name, c.start_date, c.end_date,
           c.ad_slot_size, c.budget, c.remaining_budget, c.targeting
    FROM c_lines c LEFT JOIN advertisers a ON c.advertiser_name = a.advertiser_name
),
campaigns AS (
    SELECT campaign_id, advertiser_id, campaign_name, start_date, end_date, ad_slot_size, budget, remaining_budget
    FROM campaign_lines QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY line_no) = 1
),
targeting_lines AS (
    SELECT line_no, campaign_id, string_split(targeting, ',') AS parts FROM c_lines WHERE targeting IS NOT NULL
),
targeting_parsed AS (
    SELECT line_no, campaign_id,
           TRY_CAST(regexp_extract(trim(parts[1]), '^Age ([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS min_age,
           TRY_CAST(regexp_extract(trim(parts[1]), '^Age ([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS max_age,
           (SELECT id FROM interest_codes WHERE name = trim(parts[2])) AS interest_id,
           (SELECT id FROM location_codes WHERE name = trim(parts[3])) AS location_id
    FROM targeting_lines
    WHERE len(parts) = 3 AND regexp_full_match(trim(parts[1]), 'Age [0-9]+-[0-9]+')
),
targeting AS (
    SELECT campaign_id, min_age, max_age, interest_id, location_id
    FROM targeting_parsed QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY line_no) = 1
),
u_lines AS (SELECT DISTINCT * FROM ad_users),
user_lines AS (
    SELECT line_no, user_id, age,
           CASE WHEN gender IN ('Male', 'Female', 'Other') THEN gender END AS gender,
           (SELECT id FROM location_codes WHERE name = u.location) AS location_id,
           signup_date
    FROM u_lines u
),
users AS (
    SELECT user_id, age, gender, location_id, signup_date
    FROM user_lines QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1
),
user_interests AS (
    SELECT DISTINCT i.user_id, ic.id AS interest_id
    FROM (SELECT user_id, trim(unnest(string_split(interests, ','))) AS item
          FROM ad_users WHERE interests IS NOT NULL) i
    JOIN interest_codes ic ON ic.name = i.item
),
campaign_names AS (
    SELECT campaign_name, arg_max(campaign_id, line_no) AS campaign_id FROM ad_campaigns
    WHERE campaign_name IS NOT NULL AND campaign_name <> '' GROUP BY campaign_name
),
e_lines AS (SELECT DISTINCT * FROM ad_events),
event_lines AS (
    SELECT e.line_no, e.event_id, n.campaign_id, e.user_id,
           (SELECT id FROM device_codes WHERE name = e.device) AS device_id,
           (SELECT id FROM location_codes WHERE name = e.location) AS location_id,
           e.ts, e.bid_amount, e.ad_cost, e.was_clicked, e.click_ts, e.ad_revenue
    FROM e_lines e LEFT JOIN campaign_names n ON e.campaign_name = n.campaign_name
),
valid_lines AS (
    SELECT * FROM event_lines
    WHERE ts IS NOT NULL AND (user_id IS NULL OR user_id IN (SELECT user_id FROM users))
),
events AS (
    SELECT event_id, campaign_id, user_id, device_id, location_id, ts, bid_amount, ad_cost, was_clicked, click_ts, ad_revenue
    FROM valid_lines QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no) = 1
),
advertised AS (
    SELECT c.campaign_id, c.campaign_name, a.advertiser_id, a.advertiser_name
    FROM campaigns c JOIN advertisers a ON c.advertiser_id = a.advertiser_id
),
interest_names AS (
    SELECT ui.user_id, string_agg(ic.name, ', ' ORDER BY ic.name) AS interests
    FROM user_interests ui JOIN interest_codes ic ON ic.id = ui.interest_id GROUP BY ui.user_id
),
profiles AS (
    SELECT u.user_id, u.age, u.gender, lc.name AS location, n.interests
    FROM users u JOIN location_codes lc ON lc.id = u.location_id JOIN interest_names n ON n.user_id = u.user_id
),
enriched AS (
    SELECT e.campaign_id, a.campaign_name, a.advertiser_name, t.min_age, t.max_age, ic.name AS interest,
           lc.name AS location, e.event_id, e.user_id, dc.name AS device_type, e.ts, e.click_ts
    FROM events e
    JOIN advertised a ON a.campaign_id = e.campaign_id
    JOIN targeting t ON t.campaign_id = e.campaign_id AND t.interest_id IS NOT NULL AND t.location_id IS NOT NULL
    JOIN interest_codes ic ON ic.id = t.interest_id
    JOIN location_codes lc ON lc.id = e.location_id
    JOIN device_codes dc ON dc.id = e.device_id
),
profiled AS (SELECT * FROM enriched WHERE user_id IN (SELECT user_id FROM profiles)),
daily_spend AS (
    SELECT CAST(e.ts AS DATE) AS date, a.advertiser_name, CAST(round(sum(e.ad_cost), 2) AS DECIMAL(38,2)) AS cost
    FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id GROUP BY ALL
),
daily_region AS (
    SELECT CAST(e.ts AS DATE) AS date, lc.name AS region, a.advertiser_name,
           CAST(round(sum(e.ad_cost), 2) AS DECIMAL(38,2)) AS cost
    FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id JOIN location_codes lc ON lc.id = e.location_id
    GROUP BY ALL
),
daily_clicks AS (
    SELECT CAST(ts AS DATE) AS date, CAST(user_id AS VARCHAR) AS user_id, count(*) AS clicks
    FROM events WHERE user_id IS NOT NULL AND click_ts IS NOT NULL GROUP BY ALL
),
timeline AS (
    SELECT e.user_id, e.ts, e.event_id, c.campaign_name, e.click_ts IS NOT NULL AS was_clicked
    FROM events e JOIN campaigns c ON c.campaign_id = e.campaign_id WHERE e.user_id IS NOT NULL
)
"""


def _profile_report(total_filter: str) -> str:
    return LOADED + f"""
, ranked AS (
    SELECT user_id, count(*) AS total FROM events WHERE user_id IS NOT NULL {total_filter}
    GROUP BY user_id ORDER BY total DESC, user_id LIMIT 10
)
SELECT p.user_id, p.age, p.gender, p.location, p.interests,
       strftime(u.signup_date, '%Y-%m-%d') AS signup_date, r.total
FROM ranked r JOIN profiles p ON p.user_id = r.user_id JOIN users u ON u.user_id = r.user_id
ORDER BY r.total DESC, r.user_id
"""


def _event_array(alias: str = "x") -> str:
    """SQL for the JSON array text of a group's events, newest first, ties by event_id."""
    fields = ["campaign_id", "campaign_name", "advertiser_name", "min_age", "max_age", "interest", "location",
              "event_id", "user_id", "device_type"]
    parts = [f"'{f}': {alias}.{f}" for f in fields]
    parts += [f"'{f}': strftime({alias}.{f}, '%Y-%m-%d %H:%M:%S')" for f in ("ts", "click_ts")]
    return f"CAST(to_json(list({{{', '.join(parts)}}} ORDER BY {alias}.ts DESC, {alias}.event_id)) AS VARCHAR)"


LOAD_AD_CAMPAIGNS_SQL = LOADED + "SELECT * FROM campaigns"
LOAD_AD_USERS_SQL = LOADED + "SELECT * FROM users"
LOAD_AD_EVENTS_SQL = LOADED + "SELECT * FROM events"
RELOAD_AD_EVENTS_SQL = LOAD_AD_EVENTS_SQL
AD_LOAD_REJECTS_SQL = LOADED + """
SELECT 'ad_campaigns' AS source, line_no, 'duplicate_key' AS reason FROM campaign_lines
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY line_no) > 1
UNION ALL
SELECT 'ad_campaigns', line_no, 'bad_targeting' FROM c_lines
WHERE line_no NOT IN (SELECT line_no FROM targeting_parsed)
UNION ALL
SELECT 'ad_users', line_no, 'duplicate_key' FROM user_lines
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) > 1
UNION ALL
SELECT 'ad_events', line_no, CASE WHEN ts IS NULL THEN 'no_time' ELSE 'orphan_user' END FROM event_lines
WHERE ts IS NULL OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
UNION ALL
SELECT 'ad_events', line_no, 'duplicate_key' FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no) > 1
"""
NORMALIZE_USERS_SQL = LOADED + "SELECT line_no, user_id, age, gender, CAST(location_id AS INTEGER) AS location_id, signup_date FROM user_lines"
USER_INTERESTS_SQL = LOADED + "SELECT user_id, CAST(interest_id AS INTEGER) AS interest_id FROM user_interests"
ADVERTISER_DIMENSION_SQL = LOADED + "SELECT * FROM advertisers"
NORMALIZE_CAMPAIGNS_SQL = LOADED + (
    "SELECT line_no, campaign_id, advertiser_id, campaign_name, start_date, end_date, ad_slot_size, budget, remaining_budget "
    "FROM campaign_lines"
)
PARSE_TARGETING_SQL = LOADED + (
    "SELECT line_no, campaign_id, min_age, max_age, CAST(interest_id AS INTEGER) AS interest_id, "
    "CAST(location_id AS INTEGER) AS location_id FROM targeting_parsed"
)
NORMALIZE_EVENTS_SQL = LOADED + (
    "SELECT line_no, event_id, campaign_id, user_id, CAST(device_id AS INTEGER) AS device_id, "
    "CAST(location_id AS INTEGER) AS location_id, ts, bid_amount, ad_cost, was_clicked, click_ts, ad_revenue FROM event_lines"
)
ENFORCE_REFERENCES_SQL = LOADED + (
    "SELECT line_no, event_id, user_id FROM e_lines "
    "WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ad_users)"
)
DEDUPE_FIRST_SQL = LOADED + "SELECT event_id, min(line_no) AS line_no FROM valid_lines GROUP BY event_id"

TOP_USERS_SQL = _profile_report("")
TOP_USERS_BY_CLICKS_SQL = _profile_report("AND click_ts IS NOT NULL")

TOP_CAMPAIGNS_BY_CTR_SQL = LOADED + f"""
, totals AS (
    SELECT a.campaign_id, a.campaign_name, count(*) AS impressions, count(e.click_ts) AS clicks
    FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id
    WHERE a.advertiser_name = 'Advertiser_1'
      AND e.ts >= TIMESTAMP '2024-02-01 00:00:00' AND e.ts < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY ALL
)
SELECT campaign_id, campaign_name, {pct2('clicks', 'impressions')} AS ctr
FROM totals ORDER BY ctr DESC, campaign_id LIMIT 5
"""

ADVERTISER_SPEND_SQL = LOADED + """
SELECT a.advertiser_id, a.advertiser_name, CAST(round(sum(e.ad_cost), 2) AS DECIMAL(38,2)) AS spend
FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id
WHERE e.ts >= TIMESTAMP '2024-01-01 00:00:00' AND e.ts < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY ALL ORDER BY spend DESC NULLS LAST, advertiser_id
"""

ADVERTISER_TOTAL_SPEND_SQL = LOADED + """
SELECT a.advertiser_id, a.advertiser_name, CAST(round(sum(e.ad_cost), 2) AS DECIMAL(38,2)) AS spend
FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id GROUP BY ALL
"""

CAMPAIGN_CPC_CPM_SQL = LOADED + f"""
, totals AS (
    SELECT c.campaign_id, c.campaign_name, count(*) AS impressions, count(e.click_ts) AS clicks,
           CAST(sum(e.ad_cost) * 1000000 AS HUGEINT) AS cost_micros
    FROM events e JOIN campaigns c ON c.campaign_id = e.campaign_id GROUP BY ALL
)
SELECT campaign_id, campaign_name,
       {cents_to_decimal(half_up('cost_micros * 100', 'clicks * 1000000'))} AS cpc,
       {cents_to_decimal(half_up('cost_micros * 100000', 'impressions * 1000000'))} AS cpm
FROM totals ORDER BY cpc DESC NULLS LAST, campaign_id
"""

REVENUE_BY_LOCATION_SQL = LOADED + """
SELECT lc.name AS location, CAST(round(sum(e.ad_revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM events e JOIN location_codes lc ON lc.id = e.location_id GROUP BY ALL ORDER BY revenue DESC, location
"""

BUDGET_EXHAUSTION_SQL = LOADED + f"""
, totals AS (
    SELECT c.campaign_id, c.campaign_name, CAST(round(sum(e.ad_cost), 2) * 100 AS HUGEINT) AS cost_cents,
           CAST(c.budget * 100 AS HUGEINT) AS budget_cents
    FROM events e JOIN campaigns c ON c.campaign_id = e.campaign_id
    WHERE c.budget IS NOT NULL AND c.budget <> 0 GROUP BY ALL
), used AS (
    SELECT campaign_id, campaign_name, {half_up('cost_cents * 10000', 'budget_cents')} AS used_x100
    FROM totals WHERE cost_cents IS NOT NULL
)
SELECT campaign_id, campaign_name, CAST(used_x100 AS DOUBLE) / 100 AS used_pct
FROM used WHERE used_x100 > 8000 ORDER BY used_pct DESC, campaign_id
"""

CTR_BY_DEVICE_SQL = LOADED + """
SELECT dc.name AS device_type, CAST(100 * count(e.click_ts) AS DOUBLE) / count(*) AS ctr
FROM events e JOIN device_codes dc ON dc.id = e.device_id GROUP BY ALL
"""

CAMPAIGN_PERFORMANCE_SQL = LOADED + f"""
, totals AS (
    SELECT a.campaign_id, a.campaign_name, count(*) AS impressions, count(e.click_ts) AS clicks,
           CAST(round(sum(e.ad_cost), 2) AS DECIMAL(38,2)) AS cost
    FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id GROUP BY ALL
)
SELECT campaign_id, campaign_name, {pct2('clicks', 'impressions')} AS ctr, impressions, clicks, cost FROM totals
"""

USER_ENGAGEMENTS_SQL = LOADED + """
SELECT e.event_id, e.user_id, strftime(e.click_ts, '%Y-%m-%d %H:%M:%S') AS click_ts, a.campaign_name, a.advertiser_name
FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id
WHERE e.user_id IS NOT NULL AND e.click_ts IS NOT NULL
"""

USER_ENGAGEMENT_STATUS_SQL = LOADED + """
, asked AS (SELECT user_id FROM users UNION SELECT user_id FROM ad_events WHERE user_id IS NOT NULL),
engaged AS (
    SELECT DISTINCT e.user_id FROM events e JOIN advertised a ON a.campaign_id = e.campaign_id
    WHERE e.user_id IS NOT NULL AND e.click_ts IS NOT NULL
)
SELECT q.user_id,
       CASE WHEN q.user_id NOT IN (SELECT user_id FROM users) THEN 'not_found'
            WHEN q.user_id IN (SELECT user_id FROM engaged) THEN 'engaged' ELSE 'no_clicks' END AS status
FROM asked q
"""

DAILY_CAMPAIGN_CTR_SQL = LOADED + """
SELECT CAST(e.ts AS DATE) AS date, c.campaign_name, count(*) AS impressions, count(e.click_ts) AS clicks,
       CAST(100 * count(e.click_ts) AS DOUBLE) / count(*) AS ctr
FROM events e JOIN campaigns c ON c.campaign_id = e.campaign_id GROUP BY ALL
"""
USER_TIMELINE_SQL = LOADED + "SELECT * FROM timeline"
DAILY_ADVERTISER_SPEND_SQL = LOADED + "SELECT * FROM daily_spend"
UPSERT_DAILY_ROLLUPS_SQL = DAILY_ADVERTISER_SPEND_SQL
DAILY_REGION_SPEND_SQL = LOADED + "SELECT * FROM daily_region"
DAILY_USER_CLICKS_SQL = LOADED + "SELECT * FROM daily_clicks"
STREAM_AD_ROLLUPS_SQL = LOADED + """
SELECT 'daily_advertiser_spend' AS "table", date, '' AS region, advertiser_name AS name, CAST(cost AS DECIMAL(38,2)) AS value
FROM daily_spend
UNION ALL SELECT 'daily_region_spend', date, region, advertiser_name, cost FROM daily_region
UNION ALL SELECT 'daily_user_clicks', date, '', user_id, clicks FROM daily_clicks
"""
TRAILING_CAMPAIGN_REACH_SQL = LOADED + """
, days AS (SELECT unnest(range(1, 31)) AS day)
SELECT campaign_id, CAST(ts AS DATE) + CAST(day AS INTEGER) AS as_of, count(*) AS impressions,
       count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE click_ts IS NOT NULL) AS clickers
FROM events CROSS JOIN days WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_CTR_ON_DATE_SQL = LOADED + f"""
, day AS (
    SELECT c.campaign_name, count(*) AS impressions, count(e.click_ts) AS clicks
    FROM events e JOIN campaigns c ON c.campaign_id = e.campaign_id
    WHERE c.campaign_name = 'Campaign_4' AND CAST(e.ts AS DATE) = DATE '2024-02-14' GROUP BY ALL
)
SELECT campaign_name, {pct2('clicks', 'impressions')} AS ctr FROM day
"""

USER_RECENT_TIMELINE_SQL = LOADED + """
SELECT * FROM timeline QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id) <= 10
"""

TOP_ADVERTISERS_30D_SQL = LOADED + """
SELECT advertiser_name, sum(cost) AS spend FROM daily_spend
WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
GROUP BY ALL ORDER BY spend DESC NULLS LAST, advertiser_name DESC LIMIT 5
"""

TOP_REGION_ADVERTISERS_30D_SQL = LOADED + """
SELECT region, advertiser_name, sum(cost) AS spend FROM daily_region
WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
GROUP BY region, advertiser_name
QUALIFY row_number() OVER (PARTITION BY region ORDER BY spend DESC NULLS LAST, advertiser_name DESC) <= 5
"""

TOP_CLICKERS_30D_SQL = LOADED + """
SELECT user_id, CAST(sum(clicks) AS BIGINT) AS clicks FROM daily_clicks
WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
GROUP BY ALL ORDER BY clicks DESC, user_id DESC LIMIT 10
"""

USER_PROFILES_SQL = LOADED + "SELECT * FROM profiles"
ENRICHED_EVENTS_SQL = LOADED + "SELECT * FROM enriched"

MIGRATE_USER_DOCUMENTS_SQL = LOADED + f"""
, arrays AS (
    SELECT x.user_id, {_event_array()} AS events
    FROM profiled x GROUP BY x.user_id
)
SELECT p.user_id, p.age, p.gender, p.location, p.interests, coalesce(a.events, '[]') AS events
FROM profiles p LEFT JOIN arrays a ON a.user_id = p.user_id
"""
APPEND_USER_EVENTS_SQL = MIGRATE_USER_DOCUMENTS_SQL

USER_HISTORY_SQL = LOADED + f"""
, arrays AS (
    SELECT x.user_id, {_event_array()} AS events
    FROM profiled x WHERE x.user_id = 1 GROUP BY x.user_id
)
SELECT p.user_id, coalesce(a.events, '[]') AS events
FROM profiles p LEFT JOIN arrays a ON a.user_id = p.user_id WHERE p.user_id = 1
"""

EXPORT_USER_HISTORY_SQL = LOADED + f"""
, arrays AS (
    SELECT x.user_id, {_event_array()} AS events
    FROM profiled x WHERE x.user_id = 1 GROUP BY x.user_id
)
SELECT p.user_id, '{{"events":' || coalesce(a.events, '[]') || '}}' AS json
FROM profiles p LEFT JOIN arrays a ON a.user_id = p.user_id WHERE p.user_id = 1
"""

USER_LATEST_EVENTS_SQL = LOADED + f"""
, latest AS (
    SELECT * FROM profiled QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id) <= 5
), arrays AS (
    SELECT x.user_id, {_event_array()} AS events
    FROM latest x GROUP BY x.user_id
)
SELECT p.user_id, coalesce(a.events, '[]') AS events FROM profiles p LEFT JOIN arrays a ON a.user_id = p.user_id
"""

HOURLY_CLICKS_SQL = LOADED + """
SELECT campaign_name, CAST(hour(click_ts) AS VARCHAR) || '-' || CAST(hour(click_ts) + 1 AS VARCHAR) AS hours,
       count(*) AS clicks
FROM profiled
WHERE advertiser_name = 'Advertiser_1'
  AND click_ts >= TIMESTAMP '2024-02-01 00:00:00' AND click_ts < TIMESTAMP '2024-02-08 00:00:00'
GROUP BY campaign_name, hour(click_ts) ORDER BY campaign_name, hour(click_ts)
"""

AD_FATIGUE_SQL = LOADED + """
SELECT user_id, campaign_name, count(*) AS impressions FROM profiled
GROUP BY ALL HAVING count(*) >= 5 AND count(click_ts) = 0
"""

TOP_USER_CATEGORIES_SQL = LOADED + """
SELECT user_id, interest AS category, count(*) AS clicks FROM profiled WHERE click_ts IS NOT NULL
GROUP BY user_id, interest QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, interest) <= 3
"""

BUILD_AD_ROLLUPS_SQL = LOADED + """
SELECT 'daily_campaign_ctr' AS "table", CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT CAST(e.ts AS DATE), c.campaign_name FROM events e JOIN campaigns c ON c.campaign_id = e.campaign_id)
UNION ALL SELECT 'user_timeline', count(*) FROM timeline
UNION ALL SELECT 'daily_advertiser_spend', count(*) FROM daily_spend
UNION ALL SELECT 'daily_region_spend', count(*) FROM daily_region
UNION ALL SELECT 'daily_user_clicks', count(*) FROM daily_clicks
"""


# Every statement above by query name.
STATEMENTS = {name[: -len("_SQL")].lower(): sql for name, sql in dict(globals()).items() if name.endswith("_SQL")}
