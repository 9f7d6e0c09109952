"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement reads the landed tables as views named after them. It is
written the plain way -- dedup windows, a rule-table join, explicit
touch x conversion pairs -- independently of the Spark formulation (running
scans, enrichment chains), so comparing the two checks the Spark side.
The report window is 2025-09-01 .. 2025-12-31 00:00 local, as in the
default ``Settings``.
"""

from __future__ import annotations

_BASE = r"""
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY batch_date DESC, ingest_seq) AS rn
    FROM visit_log) WHERE rn = 1
),
links AS (
  SELECT DISTINCT client_id, param_value AS account_id FROM visitor_params
  WHERE param_key = 'UserID' AND param_value IS NOT NULL AND param_value <> ''
    AND client_id IS NOT NULL AND client_id <> ''
),
hh AS (
  SELECT client_id, string_agg(account_id, '|' ORDER BY account_id) AS household_id,
         count(*)::INT AS account_count
  FROM links GROUP BY client_id
),
members AS (
  SELECT DISTINCT hh.household_id AS identity, links.account_id
  FROM links JOIN hh USING (client_id)
),
inv AS (
  SELECT DISTINCT referrer AS identifier FROM account_docs
  WHERE referrer IS NOT NULL AND referrer <> '000000000000000000000000'
),
codes AS (
  SELECT account_id, regexp_replace(affiliate_settings.ref_code, '^\s+|\s+$', '', 'g') AS code
  FROM account_docs
  WHERE affiliate_settings.ref_code IS NOT NULL AND affiliate_settings.ref_code <> ''
),
refs AS (
  SELECT i.identifier, coalesce(c.code, i.identifier) AS ref_label
  FROM inv i LEFT JOIN codes c ON c.account_id = i.identifier
  UNION ALL
  SELECT DISTINCT code, code FROM codes WHERE code NOT IN (SELECT identifier FROM inv)
),
vi AS (
  SELECT v.*, coalesce(hh.household_id, 'h_' || v.user_hash, 'c_' || v.client_id) AS identity,
         CASE WHEN hh.household_id IS NOT NULL AND hh.account_count > 1 THEN 'mongo_household'
              WHEN hh.household_id IS NOT NULL THEN 'mongo'
              WHEN v.user_hash IS NOT NULL THEN 'hash' ELSE 'client_id' END AS identity_source,
         CASE WHEN regexp_full_match(v.visit_id, '[0-9]+') THEN TRY_CAST(v.visit_id AS DECIMAL(20,0)) END AS num
  FROM v LEFT JOIN hh USING (client_id)
),
firsts AS (
  SELECT visit_id,
         first_value(ref_tag) OVER (PARTITION BY coalesce(identity, chr(0) || 'v_' || visit_id)
                                    ORDER BY visit_time NULLS LAST, num, visit_id) AS first_tag
  FROM vi
),
labelled AS (
  SELECT vi.*, f.first_tag, l1.ref_label AS last_ref_label, l2.ref_label AS first_ref_label
  FROM vi JOIN firsts f USING (visit_id)
  LEFT JOIN refs l1 ON l1.identifier = vi.ref_tag
  LEFT JOIN refs l2 ON l2.identifier = f.first_tag
),
last_rule AS (
  SELECT visit_id, channel, is_significant, is_paid_direct FROM (
    SELECT l.visit_id, r.channel, r.is_significant, r.is_paid_direct,
           row_number() OVER (PARTITION BY l.visit_id ORDER BY r.rule_order) AS rn
    FROM labelled l JOIN channel_rules r ON
      (r.ref_known IS NULL OR r.ref_known = (l.last_ref_label IS NOT NULL))
      AND (r.utm_source IS NULL OR r.utm_source = l.last_utm_source)
      AND (r.utm_medium IS NULL OR r.utm_medium = l.last_utm_medium)
      AND (r.platform_type IS NULL OR r.platform_type = l.last_platform_type)
      AND (r.referrer_domain IS NULL OR r.referrer_domain = l.last_referrer_domain)
      AND (r.traffic_source IS NULL OR r.traffic_source = l.last_traffic_source)
  ) WHERE rn = 1
),
first_rule AS (
  SELECT visit_id, channel, is_paid_direct FROM (
    SELECT l.visit_id, r.channel, r.is_paid_direct,
           row_number() OVER (PARTITION BY l.visit_id ORDER BY r.rule_order) AS rn
    FROM labelled l JOIN channel_rules r ON
      (r.ref_known IS NULL OR r.ref_known = (l.first_ref_label IS NOT NULL))
      AND (r.utm_source IS NULL OR r.utm_source = l.first_utm_source)
      AND (r.utm_medium IS NULL OR r.utm_medium = l.first_utm_medium)
      AND (r.platform_type IS NULL OR r.platform_type = l.first_platform_type)
      AND (r.referrer_domain IS NULL OR r.referrer_domain = l.first_referrer_domain)
      AND (r.traffic_source IS NULL OR r.traffic_source = l.first_traffic_source)
  ) WHERE rn = 1
),
classified AS (
  SELECT l.visit_id, lr.channel AS last_channel, fr.channel AS first_channel,
         coalesce(lr.is_significant, false) AS is_significant,
         coalesce(lr.is_paid_direct, false) AS is_paid_direct,
         coalesce(fr.is_paid_direct, false) AS first_is_paid_direct,
         l.last_ref_label, l.first_ref_label
  FROM labelled l LEFT JOIN last_rule lr USING (visit_id) LEFT JOIN first_rule fr USING (visit_id)
),
pay AS (
  SELECT payment_id, "user" AS account_id,
         coalesce(CAST(amount AS DECIMAL(18,6)), 0::DECIMAL(18,6)) AS amount,
         coalesce(status, '') AS status, created_at + INTERVAL 3 HOUR AS t
  FROM payment_docs WHERE created_at IS NOT NULL
),
failed AS (
  SELECT p.payment_id, p.account_id, p.amount, p.t AS created_ts FROM pay p
  WHERE p.status <> 'approved' AND p.t < TIMESTAMP '2025-12-31 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM pay a WHERE a.status = 'approved' AND a.account_id = p.account_id
                    AND a.t > p.t AND a.t <= p.t + INTERVAL 1 HOUR)
),
conv AS (
  SELECT 'payment' AS conversion_kind, p.payment_id AS conversion_id, p.account_id,
         p.t AS conversion_ts, p.amount, p.status = 'approved' AS is_approved,
         p.payment_id IN (SELECT payment_id FROM failed) AS is_failed
  FROM pay p WHERE p.t < TIMESTAMP '2025-12-31 00:00:00'
  UNION ALL
  SELECT 'registration', account_id, account_id, created_at + INTERVAL 3 HOUR, 0::DECIMAL(18,6),
         false, false
  FROM account_docs
  WHERE created_at IS NOT NULL AND created_at + INTERVAL 3 HOUR < TIMESTAMP '2025-12-31 00:00:00'
),
fan AS (SELECT conv.*, m.identity FROM conv JOIN members m USING (account_id)),
touches AS (
  SELECT vi.visit_id, vi.identity, vi.visit_time AS ts, vi.num, c.is_significant AS sig
  FROM vi JOIN classified c USING (visit_id)
  WHERE vi.identity IS NOT NULL AND vi.visit_time >= TIMESTAMP '2025-09-01 00:00:00'
    AND vi.visit_time < TIMESTAMP '2025-12-31 00:00:00'
),
pairs AS (
  SELECT f.*, t.visit_id, t.ts, t.num, t.sig
  FROM fan f JOIN touches t ON t.identity = f.identity AND t.ts <= f.conversion_ts
),
group_sig AS (
  SELECT conversion_kind, conversion_id, identity, bool_or(sig) AS any_sig
  FROM pairs GROUP BY ALL
),
eligible AS (
  SELECT p.* FROM pairs p JOIN group_sig g USING (conversion_kind, conversion_id, identity)
  WHERE p.sig OR NOT g.any_sig
),
weighted AS (
  SELECT e.*,
         1.0 / count(*) OVER (PARTITION BY conversion_kind, conversion_id) AS linear_weight,
         pow(2.0, -(epoch(conversion_ts) - epoch(ts)) / 86400.0 / 7.0)
           / sum(pow(2.0, -(epoch(conversion_ts) - epoch(ts)) / 86400.0 / 7.0))
             OVER (PARTITION BY conversion_kind, conversion_id) AS time_decay_weight
  FROM eligible e
)
"""


_LEDGER = r"""
WITH ledger AS (
  SELECT 'last_click' AS model, * FROM (
    SELECT *, 1.0 AS weight, row_number() OVER (PARTITION BY conversion_kind, conversion_id
                                                 ORDER BY ts DESC, num DESC) AS rn FROM pairs)
  WHERE rn = 1
  UNION ALL BY NAME
  SELECT 'first_touch' AS model, * FROM (
    SELECT *, 1.0 AS weight, row_number() OVER (PARTITION BY conversion_kind, conversion_id
                                                 ORDER BY ts, num) AS rn FROM pairs)
  WHERE rn = 1
  UNION ALL BY NAME
  SELECT 'last_significant' AS model, * FROM (
    SELECT *, 1.0 AS weight, row_number() OVER (PARTITION BY conversion_kind, conversion_id
                                                 ORDER BY sig DESC, ts DESC, num DESC) AS rn
    FROM pairs)
  WHERE rn = 1
  UNION ALL BY NAME
  SELECT 'linear' AS model, * EXCLUDE (time_decay_weight, linear_weight),
         linear_weight AS weight FROM weighted
  UNION ALL BY NAME
  SELECT 'time_decay' AS model, * EXCLUDE (time_decay_weight, linear_weight),
         time_decay_weight AS weight FROM weighted
),
credited AS (
  SELECT l.*, c.last_channel AS channel, CAST(l.ts AS DATE) AS dt
  FROM ledger l JOIN classified c USING (visit_id)
)
"""


def _with(select: str) -> str:
    return "WITH " + _BASE.strip().rstrip(",") + "\n" + select.strip() + "\n"


def _single_touch(order: str) -> str:
    return _with(f"""
SELECT conversion_kind, conversion_id, account_id, conversion_ts, visit_id, ts AS visit_ts,
       amount, is_approved, is_failed
FROM (SELECT *, row_number() OVER (PARTITION BY conversion_kind, conversion_id ORDER BY {order}) AS rn
      FROM pairs) WHERE rn = 1
""")


def _with_ledger(select: str) -> str:
    base = _BASE.strip().rstrip(",")
    ledger = _LEDGER.strip()[len("WITH "):]
    return "WITH " + base + ",\n" + ledger + "\n" + select.strip() + "\n"


def _int(col: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS {typ}) END"


_TEXT = "nullif({c}, '') AS {c}"
_VISIT_COLUMNS = [
    ("visit_id", "visit_id"), ("watch_ids", _TEXT), ("visit_time", "visit_time AS visit_ts"),
    ("dt", "CAST(visit_time AS DATE) AS dt"),
    ("is_new_user", "SMALLINT"), ("start_url", _TEXT), ("page_views", "INT"),
    ("visit_duration", "INT"), ("bounce", "SMALLINT"), ("country", _TEXT), ("city", _TEXT),
    ("client_id", _TEXT), ("user_hash", _TEXT), ("ref_tag", _TEXT),
] + [(f"{f}_{c}", _TEXT) for f in ("first", "last") for c in (
    "traffic_source", "referrer_domain", "utm_source", "utm_medium", "utm_campaign",
    "utm_content", "utm_term", "platform_type", "ad_phrase", "order_id", "order_name",
    "banner_id", "banner_name")] + [
    ("browser_language", _TEXT), ("client_time_zone", "SMALLINT"),
    ("device_category", "SMALLINT"), ("browser", _TEXT), ("cookie_enabled", "SMALLINT"),
    ("javascript_enabled", "SMALLINT"), ("goals_id", _TEXT), ("batch_date", "batch_date"),
    ("ingest_seq", "ingest_seq"),
]


def _visit_select() -> str:
    parts = []
    for name, how in _VISIT_COLUMNS:
        if how in ("SMALLINT", "INT"):
            parts.append(f"{_int(name, how)} AS {name}")
        elif how == _TEXT:
            parts.append(_TEXT.format(c=name))
        else:
            parts.append(how)
    return ",\n  ".join(parts)


_SPEND_TYPED = """
SELECT CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(day AS DATE) END AS date,
       CASE WHEN regexp_full_match(campaign_id, '[0-9]+') THEN TRY_CAST(campaign_id AS BIGINT) END AS campaign_id,
       nullif(campaign_name, '') AS campaign_name, nullif(ad_group_name, '') AS ad_group_name,
       {key_cols},
       coalesce({imp}, 0) AS impressions, coalesce({clk}, 0) AS clicks,
       coalesce({mic}, 0) AS cost_micros,
       (coalesce({mic}, 0)::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS cost,
       report_date, ingest_seq
FROM {table}
"""


def _spend(table: str, key_cols: str, keys: list[str]) -> str:
    typed = _SPEND_TYPED.format(key_cols=key_cols, imp=_int("impressions", "INT"),
                                clk=_int("clicks", "INT"), mic=_int("cost", "BIGINT"),
                                table=table)
    null_any = " OR ".join(f"{k} IS NULL" for k in keys)
    part = ", ".join(keys)
    return f"""
WITH t AS ({typed})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {part}, CASE WHEN {null_any} THEN ingest_seq END
                               ORDER BY report_date DESC, ingest_seq) AS rn FROM t)
WHERE rn = 1
"""


_AD_SPEND = _spend("ad_spend", "nullif(ad_id, '') AS ad_id", ["date", "ad_id"])
_KW_SPEND = _spend("keyword_spend", "nullif(criterion, '') AS criterion, "
                   "nullif(criterion_type, '') AS criterion_type",
                   ["date", "campaign_name", "ad_group_name", "criterion"])

LOAD_VISITS_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY batch_date DESC, ingest_seq) AS rn
    FROM visit_log) WHERE rn = 1)
SELECT
  {_visit_select()}
FROM d
"""

LOAD_AD_SPEND_SQL = _AD_SPEND

LOAD_KEYWORD_SPEND_SQL = _KW_SPEND

AD_CPC_SQL = f"""
WITH s AS ({_AD_SPEND})
SELECT date, ad_id, sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(18,6) AS cost,
       CASE WHEN sum(clicks) <> 0 THEN round(sum(cost_micros)::DECIMAL(38,0) / 1000000 / sum(clicks), 4)::DECIMAL(18,4) END AS cpc
FROM s WHERE date IS NOT NULL AND date < DATE '2025-12-31' AND ad_id IS NOT NULL
GROUP BY date, ad_id
"""

SYNC_CAMPAIGN_NAMES_SQL = f"""
WITH a AS ({_AD_SPEND}), k AS ({_KW_SPEND}),
rows AS (SELECT date, campaign_id, campaign_name FROM a UNION ALL
         SELECT date, campaign_id, campaign_name FROM k),
days AS (SELECT campaign_id, date, max(campaign_name) AS day_name FROM rows
         WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL
         GROUP BY ALL),
latest AS (SELECT campaign_id, arg_max(day_name, date) AS campaign_name FROM days GROUP BY 1)
SELECT l.campaign_id, l.campaign_name,
       (SELECT min(d.date) FROM days d WHERE d.campaign_id = l.campaign_id
          AND NOT EXISTS (SELECT 1 FROM days e WHERE e.campaign_id = d.campaign_id
                          AND e.date >= d.date AND e.day_name <> l.campaign_name)) AS name_since
FROM latest l
"""

COMPARE_MODELS_SQL = _with_ledger("""
SELECT channel,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'last_click' AND is_approved), 0) AS revenue_last_click,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'first_touch' AND is_approved), 0) AS revenue_first_touch,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'last_significant' AND is_approved), 0) AS revenue_last_significant,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'linear' AND is_approved), 0) AS revenue_linear,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'time_decay' AND is_approved), 0) AS revenue_time_decay
FROM credited GROUP BY channel
""")

REPORT_BY_TOUCH_DATE_SQL = _with_ledger("""
SELECT model, dt, channel,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'registration'), 0) AS registrations,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0) AS approved_payments,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0) AS revenue,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_failed), 0) AS failed_payments,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_failed), 0) AS failed_amount
FROM credited GROUP BY model, dt, channel
""")

REVENUE_KPIS_SQL = _with_ledger("""
SELECT model, channel,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'registration'), 0) AS registrations,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0) AS approved_payments,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0) AS revenue,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_failed), 0) AS failed_payments,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_failed), 0) AS failed_amount,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0)
         / nullif(coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0), 0) AS avg_topup
FROM credited GROUP BY model, channel
""")

TIME_BUCKETS_SQL = _with("""
SELECT grain, period_start, count(*) AS visits,
       count(DISTINCT coalesce(identity, chr(0) || 'v_' || visit_id)) AS users
FROM (
  SELECT 'day' AS grain, d AS period_start, visit_id, identity FROM (
    SELECT visit_id, identity, CAST(visit_time AS DATE) AS d FROM vi
    WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31')
  UNION ALL
  SELECT 'week', CAST(date_trunc('week', visit_time) AS DATE), visit_id, identity FROM vi
  WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', visit_time) AS DATE), visit_id, identity FROM vi
  WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31')
GROUP BY grain, period_start
""")

DISTINCT_USER_SPARKLINE_SQL = _with("""
SELECT CAST(visit_time AS DATE) AS dt, false AS is_total,
       count(DISTINCT coalesce(identity, chr(0) || 'v_' || visit_id)) AS users
FROM vi WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
GROUP BY 1
UNION ALL
SELECT NULL, true, count(DISTINCT coalesce(identity, chr(0) || 'v_' || visit_id))
FROM vi WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
""")

MULTI_IDENTITY_ACCOUNTS_SQL = _with("""
SELECT m.account_id, count(*) AS identities,
       (SELECT count(DISTINCT client_id) FROM links l WHERE l.account_id = m.account_id) AS browsers
FROM members m GROUP BY m.account_id HAVING count(*) >= 2
""")

SYNC_DEVICE_LINKS_SQL = _with("SELECT client_id, account_id FROM links")

HOUSEHOLD_IDS_SQL = _with("SELECT client_id, household_id, account_count FROM hh")

IDENTITY_MEMBERS_SQL = _with("SELECT identity, account_id FROM members")

BUILD_REFERRER_DICTIONARY_SQL = _with("SELECT identifier, ref_label FROM refs")

RESOLVE_VISITORS_SQL = _with("SELECT visit_id, identity, identity_source FROM vi")

CLASSIFY_CHANNELS_SQL = _with("SELECT * FROM classified")

TRUE_FAILED_PAYMENTS_SQL = _with("SELECT * FROM failed")

CONVERSIONS_BY_IDENTITY_SQL = _with(
        "SELECT conversion_kind, conversion_id, account_id, conversion_ts, identity, amount, "
        "is_approved, is_failed FROM fan")

LAST_CLICK_ATTRIBUTION_SQL = _single_touch("ts DESC, num DESC")

FIRST_TOUCH_ATTRIBUTION_SQL = _single_touch("ts, num")

LAST_SIGNIFICANT_ATTRIBUTION_SQL = _single_touch("sig DESC, ts DESC, num DESC")

ELIGIBLE_TOUCHES_SQL = _with(
        "SELECT conversion_kind, conversion_id, identity, visit_id, ts AS visit_ts, conversion_ts, "
        "sig AS is_significant FROM eligible")

LINEAR_ATTRIBUTION_SQL = _with(
        "SELECT conversion_kind, conversion_id, visit_id, linear_weight AS weight, amount, "
        "linear_weight * amount::DOUBLE AS credited_amount FROM weighted")

TIME_DECAY_ATTRIBUTION_SQL = _with(
        "SELECT conversion_kind, conversion_id, visit_id, time_decay_weight AS weight, amount, "
        "time_decay_weight * amount::DOUBLE AS credited_amount FROM weighted")

KEYWORD_CPC_SQL = r"""
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY d, nullif(campaign_name, ''), nullif(ad_group_name, ''), nullif(criterion, ''),
                   CASE WHEN d IS NULL OR nullif(campaign_name, '') IS NULL
                          OR nullif(ad_group_name, '') IS NULL OR nullif(criterion, '') IS NULL
                        THEN ingest_seq END
      ORDER BY report_date DESC, ingest_seq) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN TRY_CAST(day AS DATE) END AS d FROM keyword_spend)
  ) WHERE rn = 1
), typed AS (
  SELECT d AS date, nullif(criterion, '') AS criterion,
         coalesce(CASE WHEN regexp_full_match(clicks, '-?[0-9]+') THEN TRY_CAST(clicks AS INT) END, 0) AS clicks,
         coalesce(CASE WHEN regexp_full_match(cost, '-?[0-9]+') THEN TRY_CAST(cost AS BIGINT) END, 0) AS micros
  FROM k
)
SELECT date, criterion, sum(clicks)::BIGINT AS clicks,
       (sum(micros)::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS cost,
       CASE WHEN sum(clicks) <> 0
            THEN round(sum(micros)::DECIMAL(38,0) / 1000000 / sum(clicks), 4)::DECIMAL(18,4) END AS cpc
FROM typed WHERE date IS NOT NULL AND date < DATE '2025-12-31' AND criterion IS NOT NULL
GROUP BY date, criterion
"""

DQ_RUN_LOG_SUMMARY_SQL = r"""
WITH l AS (SELECT DISTINCT job, line_no, line FROM run_log),
s AS (SELECT job, max(line_no) AS start_no, arg_max(line, line_no) AS start_line
      FROM l WHERE contains(line, 'Sync started') GROUP BY job),
j AS (SELECT DISTINCT job FROM l)
SELECT j.job,
       TRY_CAST(TRY_STRPTIME(substr(s.start_line, 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_start,
       count(*) FILTER (WHERE contains(l.line, '[ERROR]')) AS errors,
       count(*) FILTER (WHERE contains(l.line, '[WARNING]')) AS warnings,
       CASE WHEN count(*) FILTER (WHERE contains(l.line, '[ERROR]')) > 0 THEN 'error' ELSE 'ok' END AS error_status,
       CASE WHEN count(*) FILTER (WHERE contains(l.line, '[WARNING]')) > 0 THEN 'warning' ELSE 'ok' END AS warning_status
FROM j LEFT JOIN s USING (job) JOIN l ON l.job = j.job AND (s.start_no IS NULL OR l.line_no >= s.start_no)
GROUP BY j.job, s.start_line
"""

RESOLVE_CONTENT_PHRASE_SQL = _with("""
SELECT visit_id,
       coalesce(nullif(last_utm_content, ''), CASE WHEN last_platform_type IN ('Search', 'Context')
                THEN nullif(last_banner_name, '') END) AS last_content,
       coalesce(nullif(first_utm_content, ''), CASE WHEN first_platform_type IN ('Search', 'Context')
                THEN nullif(first_banner_name, '') END) AS first_content,
       coalesce(nullif(last_utm_term, ''), CASE WHEN last_platform_type IN ('Search', 'Context')
                THEN nullif(last_ad_phrase, '') END) AS last_phrase,
       coalesce(nullif(first_utm_term, ''), CASE WHEN first_platform_type IN ('Search', 'Context')
                THEN nullif(first_ad_phrase, '') END) AS first_phrase
FROM v
""")
COST_PER_VISIT_SQL = _with(f"""
SELECT vi.visit_id, CAST(vi.visit_time AS DATE) AS dt,
       CASE WHEN c.is_paid_direct THEN coalesce(kw.cpc, ad.cpc) END::DECIMAL(18,4) AS ad_cost_per_visit
FROM vi JOIN classified c USING (visit_id)
LEFT JOIN ({KEYWORD_CPC_SQL}) kw
  ON kw.date = CAST(vi.visit_time AS DATE)
 AND kw.criterion = CASE WHEN nullif(vi.last_ad_phrase, '') = 'Autotargeting' THEN '---autotargeting'
                         ELSE replace(nullif(vi.last_ad_phrase, ''), ' (ad display criteria)', '') END
LEFT JOIN ({AD_CPC_SQL}) ad
  ON ad.date = CAST(vi.visit_time AS DATE) AND ad.ad_id = nullif(vi.last_banner_id, '')
WHERE vi.visit_time >= TIMESTAMP '2025-09-01 00:00:00'
  AND vi.visit_time < TIMESTAMP '2025-12-31 00:00:00'
""")

_DIM = ("SELECT CAST(campaign_id AS VARCHAR) AS cid, campaign_name || ' (' || campaign_id || ')' AS lbl "
        f"FROM ({SYNC_CAMPAIGN_NAMES_SQL})")
RESOLVE_CAMPAIGN_SQL = _with(f"""
SELECT l.visit_id,
       coalesce(nullif(l.last_ref_label, ''),
                CASE WHEN c.is_paid_direct THEN coalesce(last_o.lbl, last_t.lbl, nullif(l.last_utm_campaign, ''),
                                                 nullif(l.last_order_name, ''))
                     ELSE nullif(l.last_utm_campaign, '') END) AS last_campaign,
       coalesce(nullif(l.first_ref_label, ''),
                CASE WHEN c.first_is_paid_direct THEN coalesce(first_o.lbl, first_t.lbl, nullif(l.first_utm_campaign, ''),
                                                 nullif(l.first_order_name, ''))
                     ELSE nullif(l.first_utm_campaign, '') END) AS first_campaign
FROM labelled l JOIN classified c USING (visit_id)
LEFT JOIN ({_DIM}) last_o ON last_o.cid = nullif(l.last_order_id, '')
LEFT JOIN ({_DIM}) last_t ON last_t.cid = nullif(regexp_extract(l.last_utm_campaign, '_([0-9]+)$', 1), '')
LEFT JOIN ({_DIM}) first_o ON first_o.cid = nullif(l.first_order_id, '')
LEFT JOIN ({_DIM}) first_t ON first_t.cid = nullif(regexp_extract(l.first_utm_campaign, '_([0-9]+)$', 1), '')
""")

TRAFFIC_KPIS_SQL = _with(f"""
SELECT dt, last_channel, count(*) AS visits,
       count(DISTINCT ukey) AS users, sum(is_new)::BIGINT AS new_users,
       avg(dur) AS mean_duration, avg(pv) AS page_depth,
       sum(b)::DOUBLE / nullif(count(b), 0) AS bounce_rate
FROM (
  SELECT CAST(vi.visit_time AS DATE) AS dt, c.last_channel,
         coalesce(vi.identity, chr(0) || 'v_' || vi.visit_id) AS ukey,
         CASE WHEN row_number() OVER (PARTITION BY coalesce(vi.identity, chr(0) || 'v_' || vi.visit_id)
                                      ORDER BY vi.visit_time, vi.num, vi.visit_id) = 1
              THEN 1 ELSE 0 END AS is_new,
         {_int("vi.visit_duration", "INT")} AS dur,
         {_int("vi.page_views", "INT")} AS pv,
         {_int("vi.bounce", "SMALLINT")} AS b
  FROM vi JOIN classified c USING (visit_id)
  WHERE vi.visit_time >= TIMESTAMP '2025-09-01 00:00:00'
    AND vi.visit_time < TIMESTAMP '2025-12-31 00:00:00')
GROUP BY dt, last_channel
""")

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'visit_log' AS table_name, visit_id AS key_value, count(*) AS rows FROM visit_log
WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_docs', payment_id, count(*) FROM payment_docs
WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'account_docs', account_id, count(*) FROM account_docs
WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'ad_spend', day || '|' || ad_id, count(*) FROM ad_spend
WHERE day IS NOT NULL AND ad_id IS NOT NULL GROUP BY day, ad_id HAVING count(*) > 1
UNION ALL
SELECT 'keyword_spend', day || '|' || campaign_name || '|' || ad_group_name || '|' || criterion, count(*)
FROM keyword_spend
WHERE day IS NOT NULL AND campaign_name IS NOT NULL AND ad_group_name IS NOT NULL AND criterion IS NOT NULL
GROUP BY day, campaign_name, ad_group_name, criterion HAVING count(*) > 1
UNION ALL
SELECT 'ad_snapshots', strftime(snapshot_date, '%Y-%m-%d') || '|' || CAST(ad_id AS VARCHAR), count(*)
FROM ad_snapshots WHERE snapshot_date IS NOT NULL AND ad_id IS NOT NULL
GROUP BY snapshot_date, ad_id HAVING count(*) > 1
"""
HIGH_WATER_MARKS_SQL = f"""
SELECT 'visits' AS table_name,
       coalesce((SELECT max(dt) FROM ({LOAD_VISITS_SQL})), DATE '2025-12-31' - 360) AS mark
UNION ALL
SELECT 'ad_spend', coalesce((SELECT max(date) FROM ({LOAD_AD_SPEND_SQL})), DATE '2025-01-01')
UNION ALL
SELECT 'keyword_spend', coalesce((SELECT max(date) FROM ({LOAD_KEYWORD_SPEND_SQL})), DATE '2025-01-01')
"""
MASK_INCOMPATIBLE_METRICS_SQL = _with(f"""
SELECT c.last_channel, count(*) AS visits, bool_or(c.is_paid_direct) AS has_spend,
       CASE WHEN bool_or(c.is_paid_direct)
            THEN sum(coalesce(k.ad_cost_per_visit, 0))::DECIMAL(18,4) END AS cost,
       CASE WHEN bool_or(c.is_paid_direct)
            THEN sum(coalesce(k.ad_cost_per_visit, 0))::DOUBLE / count(*) END AS cost_per_visit
FROM ({COST_PER_VISIT_SQL}) k JOIN classified c USING (visit_id)
GROUP BY c.last_channel
""")
PERIOD_OVER_PERIOD_SQL = _with_ledger("""
SELECT kpi, cur AS current, prev AS previous, cur - prev AS change,
       (cur - prev) / nullif(prev, 0) AS pct_change,
       CASE WHEN cur > prev THEN 'up' WHEN cur < prev THEN 'down' ELSE 'flat' END AS direction
FROM (
  SELECT 'visits' AS kpi,
         count(*) FILTER (WHERE visit_time >= TIMESTAMP '2025-12-01')::DOUBLE AS cur,
         count(*) FILTER (WHERE visit_time >= TIMESTAMP '2025-11-01'
                            AND visit_time < TIMESTAMP '2025-12-01')::DOUBLE AS prev
  FROM vi WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
  UNION ALL
  SELECT 'users',
         count(DISTINCT coalesce(identity, chr(0) || 'v_' || visit_id))
           FILTER (WHERE visit_time >= TIMESTAMP '2025-12-01')::DOUBLE,
         count(DISTINCT coalesce(identity, chr(0) || 'v_' || visit_id))
           FILTER (WHERE visit_time >= TIMESTAMP '2025-11-01' AND visit_time < TIMESTAMP '2025-12-01')::DOUBLE
  FROM vi WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
  UNION ALL
  SELECT 'revenue',
         coalesce(sum(amount::DOUBLE) FILTER (WHERE ts >= TIMESTAMP '2025-12-01'
                                               AND ts < TIMESTAMP '2025-12-31'), 0),
         coalesce(sum(amount::DOUBLE) FILTER (WHERE ts >= TIMESTAMP '2025-11-01'
                                               AND ts < TIMESTAMP '2025-12-01'), 0)
  FROM credited WHERE model = 'last_click' AND conversion_kind = 'payment' AND is_approved)
""")

SNAPSHOT_ACCOUNTS_SQL = """
SELECT account_id, created_at AS created_utc, created_at + INTERVAL 3 HOUR AS created_ts,
       coalesce(platform, '') AS platform
FROM account_docs
"""
SNAPSHOT_PAYMENTS_SQL = """
SELECT payment_id, coalesce("user", '') AS account_id,
       coalesce(CAST(amount AS DECIMAL(18,6)), 0::DECIMAL(18,6)) AS amount,
       coalesce(status, '') AS status, coalesce(provider, '') AS provider,
       created_at AS created_utc, created_at + INTERVAL 3 HOUR AS created_ts
FROM payment_docs
"""
REPORT_BY_EVENT_DATE_SQL = _with_ledger("""
SELECT model, CAST(conversion_ts AS DATE) AS dt, channel,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'registration'), 0) AS registrations,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0) AS approved_payments,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_approved), 0) AS revenue,
       coalesce(sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_failed), 0) AS failed_payments,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE conversion_kind = 'payment' AND is_failed), 0) AS failed_amount
FROM credited WHERE model IN ('last_click', 'first_touch', 'last_significant')
GROUP BY model, CAST(conversion_ts AS DATE), channel
""")
CONVERSION_FUNNEL_SQL = _with_ledger("""
SELECT u.model, u.channel, u.users,
       coalesce(r.registrations, 0) AS registrations, coalesce(r.payments, 0) AS payments,
       coalesce(r.registrations, 0) / nullif(u.users, 0) AS user_to_reg,
       coalesce(r.payments, 0) / nullif(coalesce(r.registrations, 0), 0) AS reg_to_pay,
       coalesce(r.payments, 0) / nullif(u.users, 0) AS user_to_pay
FROM (SELECT unnest(['last_click', 'first_touch', 'last_significant', 'linear', 'time_decay'])
             AS model, channel, users
      FROM (SELECT c.last_channel AS channel,
                   count(DISTINCT coalesce(vi.identity, chr(0) || 'v_' || vi.visit_id)) AS users
            FROM vi JOIN classified c USING (visit_id)
            WHERE vi.visit_time >= TIMESTAMP '2025-09-01' AND vi.visit_time < TIMESTAMP '2025-12-31'
            GROUP BY 1)) u
LEFT JOIN (SELECT model, channel,
                  sum(weight) FILTER (WHERE conversion_kind = 'registration') AS registrations,
                  sum(weight) FILTER (WHERE conversion_kind = 'payment' AND is_approved) AS payments
           FROM credited GROUP BY model, channel) r
  ON r.model = u.model AND r.channel IS NOT DISTINCT FROM u.channel
""")
AD_EFFICIENCY_SQL = _with_ledger(f"""
SELECT ad_id, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(spend, 0)::DECIMAL(18,6) AS spend, coalesce(revenue, 0)::DECIMAL(18,6) AS revenue,
       coalesce(revenue, 0)::DOUBLE / nullif(coalesce(spend, 0)::DOUBLE, 0) AS roas,
       coalesce(spend, 0)::DOUBLE / nullif(coalesce(revenue, 0)::DOUBLE, 0) AS drr,
       coalesce(clicks, 0)::DOUBLE / nullif(coalesce(impressions, 0), 0) AS ctr,
       coalesce(spend, 0)::DOUBLE / nullif(coalesce(clicks, 0), 0) AS cpc,
       coalesce(spend, 0)::DOUBLE * 1000 / nullif(coalesce(impressions, 0), 0) AS cpm,
       (coalesce(revenue, 0) - coalesce(spend, 0))::DOUBLE / nullif(coalesce(spend, 0)::DOUBLE, 0) AS efficiency
FROM (SELECT ad_id, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
             sum(cost) AS spend
      FROM ({LOAD_AD_SPEND_SQL})
      WHERE date >= DATE '2025-09-01' AND date < DATE '2025-12-31' AND ad_id IS NOT NULL
      GROUP BY ad_id) s
FULL JOIN (SELECT ad_id, sum(amount) AS revenue FROM (
             SELECT CASE WHEN c.is_paid_direct AND nullif(v.last_banner_id, '') <> '0'
                         THEN nullif(v.last_banner_id, '') END AS ad_id, l.amount
             FROM credited l JOIN classified c USING (visit_id) JOIN v USING (visit_id)
             WHERE l.model = 'last_click' AND l.conversion_kind = 'payment' AND l.is_approved)
           WHERE ad_id IS NOT NULL GROUP BY ad_id) r USING (ad_id)
""")
DQ_FRESHNESS_SQL = _with("""
SELECT CASE WHEN max(visit_time) IS NULL THEN 'error'
            WHEN (epoch(TIMESTAMP '2025-12-31 02:00:00') - epoch(max(visit_time))) / 86400.0 <= 1.5 THEN 'ok'
            WHEN (epoch(TIMESTAMP '2025-12-31 02:00:00') - epoch(max(visit_time))) / 86400.0 <= 3 THEN 'warning'
            ELSE 'error' END AS status,
       max(visit_time) AS last_ts,
       (epoch(TIMESTAMP '2025-12-31 02:00:00') - epoch(max(visit_time))) / 86400.0 AS age_days
FROM vi WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
""")
DQ_DATE_GAPS_SQL = _with("""
SELECT * FROM (
  SELECT gap_start, gap_end, missing_days, 'warning' AS status FROM (
    SELECT lag(d) OVER (ORDER BY d) AS gap_start, d AS gap_end,
           (d - lag(d) OVER (ORDER BY d) - 1)::INT AS missing_days
    FROM (SELECT DISTINCT CAST(visit_time AS DATE) AS d FROM vi
          WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'))
  WHERE missing_days > 0 ORDER BY missing_days DESC, gap_start LIMIT 3)
UNION ALL
SELECT NULL, NULL, 0, 'ok' WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT d - lag(d) OVER (ORDER BY d) AS g FROM (
    SELECT DISTINCT CAST(visit_time AS DATE) AS d FROM vi
    WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31')) WHERE g > 1)
""")

UTM_DRILLDOWN_SQL = _with_ledger(f"""
SELECT (4 - (grouping(last_channel) + grouping(last_campaign) + grouping(last_content)
             + grouping(last_phrase)))::INT AS level,
       last_channel, last_campaign, last_content, last_phrase,
       count(*) AS visits, coalesce(sum(rev), 0) AS revenue
FROM (
  SELECT c.last_channel, rc.last_campaign, cp.last_content, cp.last_phrase,
         (SELECT sum(l.amount::DOUBLE) FROM credited l
          WHERE l.visit_id = vi.visit_id AND l.model = 'last_click'
            AND l.conversion_kind = 'payment' AND l.is_approved) AS rev
  FROM vi JOIN classified c USING (visit_id)
  JOIN ({RESOLVE_CAMPAIGN_SQL}) rc USING (visit_id)
  JOIN ({RESOLVE_CONTENT_PHRASE_SQL}) cp USING (visit_id)
  WHERE vi.visit_time >= TIMESTAMP '2025-09-01' AND vi.visit_time < TIMESTAMP '2025-12-31')
GROUP BY ROLLUP (last_channel, last_campaign, last_content, last_phrase)
""")
DQ_COST_RECONCILIATION_SQL = f"""
WITH s AS (SELECT min(date) AS lo, max(date) AS hi, sum(cost) AS spend
           FROM ({LOAD_AD_SPEND_SQL}) WHERE date IS NOT NULL),
a AS (SELECT coalesce(sum(k.ad_cost_per_visit), 0) AS allocated
      FROM ({COST_PER_VISIT_SQL}) k JOIN s ON k.dt BETWEEN s.lo AND s.hi)
SELECT CASE WHEN coalesce(spend, 0) <= 0 THEN 'warning'
            WHEN (spend - allocated)::DOUBLE / spend::DOUBLE <= 0.10 THEN 'ok'
            WHEN (spend - allocated)::DOUBLE / spend::DOUBLE <= 0.25 THEN 'warning'
            ELSE 'error' END AS status,
       spend::DECIMAL(18,6) AS spend, allocated::DECIMAL(18,6) AS allocated,
       CASE WHEN spend > 0 THEN (spend - allocated)::DOUBLE / spend::DOUBLE END AS diff,
       CASE WHEN spend > 0 THEN allocated::DOUBLE / spend::DOUBLE END AS coverage
FROM (SELECT spend, (SELECT allocated FROM a) AS allocated FROM s)
"""

DQ_DUPLICATES_SQL = f"""
SELECT check_name, CASE WHEN value > 0 THEN 'error' ELSE 'ok' END AS status, value::BIGINT AS value
FROM (
  SELECT 'visits' AS check_name, count(*) - count(DISTINCT visit_id) AS value FROM ({LOAD_VISITS_SQL})
  UNION ALL
  SELECT 'payments_accounts',
         (SELECT count(*) - count(DISTINCT payment_id) FROM payment_docs)
         + (SELECT count(*) - count(DISTINCT account_id) FROM account_docs)
  UNION ALL
  SELECT 'mart', count(*) - count(DISTINCT visit_id) FROM ({LOAD_VISITS_SQL})
  WHERE visit_ts >= TIMESTAMP '2025-09-01' AND visit_ts < TIMESTAMP '2025-12-31')
"""
DQ_ROW_COUNT_DROP_SQL = f"""
WITH cur AS (
  SELECT 'rows_raw_visits' AS metric, count(*) AS current FROM ({LOAD_VISITS_SQL})
  UNION ALL
  SELECT 'rows_accounts_payments',
         (SELECT count(*) FROM account_docs) + (SELECT count(*) FROM payment_docs)
  UNION ALL
  SELECT 'rows_mart', count(*) FROM ({LOAD_VISITS_SQL})
  WHERE visit_ts >= TIMESTAMP '2025-09-01' AND visit_ts < TIMESTAMP '2025-12-31'),
prior AS (SELECT metric, arg_max(value, run_ts) AS prior FROM quality_history GROUP BY metric)
SELECT cur.metric AS check_name, CASE WHEN current < prior THEN 'error' ELSE 'ok' END AS status,
       current::BIGINT AS current, prior::DOUBLE AS prior
FROM cur LEFT JOIN prior USING (metric)
"""
UNIT_COSTS_SQL = _with_ledger(f"""
SELECT last_campaign, cost, visits, users, new_users, registrations, payments,
       cost::DOUBLE / nullif(visits, 0) AS cost_per_visit,
       cost::DOUBLE / nullif(registrations, 0) AS cost_per_registration,
       cost::DOUBLE / nullif(payments, 0) AS cost_per_payment,
       cost::DOUBLE / nullif(users, 0) AS cost_per_user,
       cost::DOUBLE / nullif(new_users, 0) AS cost_per_new_user
FROM (
  SELECT rc.last_campaign, sum(coalesce(k.ad_cost_per_visit, 0))::DECIMAL(18,4) AS cost,
         count(*) AS visits, count(DISTINCT w.ukey) AS users, sum(w.is_new)::BIGINT AS new_users,
         coalesce(sum((SELECT count(*) FROM credited l WHERE l.visit_id = w.visit_id
                       AND l.model = 'last_click' AND l.conversion_kind = 'registration')), 0)::DOUBLE
           AS registrations,
         coalesce(sum((SELECT count(*) FROM credited l WHERE l.visit_id = w.visit_id
                       AND l.model = 'last_click' AND l.conversion_kind = 'payment'
                       AND l.is_approved)), 0)::DOUBLE AS payments
  FROM (SELECT vi.visit_id, coalesce(vi.identity, chr(0) || 'v_' || vi.visit_id) AS ukey,
               CASE WHEN row_number() OVER (PARTITION BY coalesce(vi.identity, chr(0) || 'v_' || vi.visit_id)
                                            ORDER BY vi.visit_time, vi.num, vi.visit_id) = 1
                    THEN 1 ELSE 0 END AS is_new
        FROM vi WHERE vi.visit_time >= TIMESTAMP '2025-09-01'
                  AND vi.visit_time < TIMESTAMP '2025-12-31') w
  JOIN classified c USING (visit_id)
  JOIN ({RESOLVE_CAMPAIGN_SQL}) rc USING (visit_id)
  JOIN ({COST_PER_VISIT_SQL}) k USING (visit_id)
  WHERE c.is_paid_direct
  GROUP BY rc.last_campaign)
""")

STREAM_VISIT_LANDING_SQL = f"""
SELECT visit_id, visit_ts, dt, client_id, user_hash, page_views, visit_duration, batch_date,
       ingest_seq
FROM ({LOAD_VISITS_SQL})
"""
STREAM_CHANNEL_VISITS_SQL = _with("""
SELECT CAST(v.visit_time AS DATE) AS dt, c.last_channel, count(*) AS visits
FROM v JOIN classified c USING (visit_id)
GROUP BY 1, 2
""")
STREAM_PAYMENT_REVENUE_SQL = """
SELECT date_trunc('hour', created_at + INTERVAL 3 HOUR) AS hour, count(*) AS payments,
       count(*) FILTER (WHERE status = 'approved') AS approved,
       coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE status = 'approved'), 0)::DECIMAL(18,6)
         AS revenue
FROM payment_docs WHERE created_at IS NOT NULL
GROUP BY 1
"""
STREAM_LINK_DISCOVERY_SQL = """
WITH firsts AS (
  SELECT client_id, param_value AS account_id, min(obs_date) AS first_date FROM visitor_params
  WHERE param_key = 'UserID' AND param_value IS NOT NULL AND param_value <> ''
    AND client_id IS NOT NULL AND client_id <> ''
  GROUP BY 1, 2),
daily AS (SELECT first_date AS obs_date, count(*) AS new_links FROM firsts GROUP BY 1)
SELECT obs_date, new_links, sum(new_links) OVER (ORDER BY obs_date)::BIGINT AS total_links FROM daily
"""
DQ_LINK_GROWTH_SQL = _with("""
SELECT CASE WHEN n_totals < 2 THEN 'ok'
            WHEN last_delta < 0 THEN 'error'
            WHEN (n_deltas >= 5 AND med > 0 AND last_delta < 0.3 * med)
              OR (n_deltas >= 8 AND mean_before5 > 0 AND mean_last5 < 0.5 * mean_before5)
              THEN 'warning'
            ELSE 'ok' END AS status,
       total::BIGINT AS total, last_delta::BIGINT AS last_delta
FROM (
  SELECT count(*) AS n_totals, max(v) FILTER (WHERE rk = 1) AS total,
         count(delta) AS n_deltas, max(delta) FILTER (WHERE rk = 1) AS last_delta,
         median(delta) FILTER (WHERE rk > 1) AS med,
         avg(delta) FILTER (WHERE rk <= 5) AS mean_last5,
         avg(delta) FILTER (WHERE rk > 5) AS mean_before5
  FROM (
    SELECT rk, v, v - lead(v) OVER (ORDER BY rk) AS delta
    FROM (
      SELECT v, row_number() OVER (ORDER BY now DESC, run_ts DESC) AS rk
      FROM (
        SELECT run_ts, value AS v, 0 AS now FROM quality_history WHERE metric = 'links_total'
        UNION ALL
        SELECT NULL, (SELECT count(*) FROM links), 1
      ) series
    ) ranked
    WHERE rk <= 30
  ) deltas
) stats
""")

CREDIT_LEDGER_SQL = _with_ledger("""
SELECT model, conversion_kind, conversion_id, account_id, conversion_ts, visit_id, ts AS touch_ts,
       weight::DOUBLE AS weight, amount, is_approved, is_failed
FROM ledger
""")
CREDIT_PER_VISIT_SQL = _with_ledger("""
SELECT vi.visit_id,
       coalesce(sum(weight) FILTER (WHERE model = 'last_click' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_count,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'last_click' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_sum,
       coalesce(sum(weight) FILTER (WHERE model = 'last_click' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_count,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'last_click' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_sum,
       coalesce(sum(weight) FILTER (WHERE model = 'last_click' AND conversion_kind = 'registration'), 0) AS registrations_count,
       coalesce(sum(weight) FILTER (WHERE model = 'first_touch' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_count_first_touch,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'first_touch' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_sum_first_touch,
       coalesce(sum(weight) FILTER (WHERE model = 'first_touch' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_count_first_touch,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'first_touch' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_sum_first_touch,
       coalesce(sum(weight) FILTER (WHERE model = 'first_touch' AND conversion_kind = 'registration'), 0) AS registrations_count_first_touch,
       coalesce(sum(weight) FILTER (WHERE model = 'last_significant' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_count_last_significant,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'last_significant' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_sum_last_significant,
       coalesce(sum(weight) FILTER (WHERE model = 'last_significant' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_count_last_significant,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'last_significant' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_sum_last_significant,
       coalesce(sum(weight) FILTER (WHERE model = 'last_significant' AND conversion_kind = 'registration'), 0) AS registrations_count_last_significant,
       coalesce(sum(weight) FILTER (WHERE model = 'linear' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_count_linear,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'linear' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_sum_linear,
       coalesce(sum(weight) FILTER (WHERE model = 'linear' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_count_linear,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'linear' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_sum_linear,
       coalesce(sum(weight) FILTER (WHERE model = 'linear' AND conversion_kind = 'registration'), 0) AS registrations_count_linear,
       coalesce(sum(weight) FILTER (WHERE model = 'time_decay' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_count_time_decay,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'time_decay' AND conversion_kind = 'payment' AND is_approved), 0) AS payments_approved_sum_time_decay,
       coalesce(sum(weight) FILTER (WHERE model = 'time_decay' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_count_time_decay,
       coalesce(sum(weight * amount::DOUBLE) FILTER (WHERE model = 'time_decay' AND conversion_kind = 'payment' AND is_failed), 0) AS payments_failed_sum_time_decay,
       coalesce(sum(weight) FILTER (WHERE model = 'time_decay' AND conversion_kind = 'registration'), 0) AS registrations_count_time_decay
FROM vi LEFT JOIN ledger l USING (visit_id)
WHERE vi.visit_time >= TIMESTAMP '2025-09-01' AND vi.visit_time < TIMESTAMP '2025-12-31'
GROUP BY vi.visit_id
""")
SYNC_AD_IMAGES_SQL = """
SELECT image_hash, name, type, subtype, original_url, preview_url FROM (
  SELECT *, row_number() OVER (PARTITION BY image_hash
                               ORDER BY fetch_date DESC, name DESC NULLS LAST) AS rn
  FROM image_docs WHERE image_hash IS NOT NULL)
WHERE rn = 1
"""
CAMPAIGN_SCOPE_SQL = f"""
WITH d AS (SELECT DISTINCT campaign_id FROM ({SYNC_CAMPAIGN_NAMES_SQL}) WHERE campaign_id IS NOT NULL),
s AS (SELECT campaign_id FROM ({LOAD_AD_SPEND_SQL}) WHERE campaign_id IS NOT NULL
      UNION SELECT campaign_id FROM ({LOAD_KEYWORD_SPEND_SQL}) WHERE campaign_id IS NOT NULL),
p AS (SELECT DISTINCT campaign_id FROM ad_snapshots WHERE campaign_id IS NOT NULL)
SELECT campaign_id, 'dimension' AS source FROM d
UNION ALL
SELECT campaign_id, 'spend' FROM s WHERE NOT EXISTS (SELECT 1 FROM d)
UNION ALL
SELECT campaign_id, 'platform' FROM p WHERE NOT EXISTS (SELECT 1 FROM d) AND NOT EXISTS (SELECT 1 FROM s)
"""

DQ_FILL_RATE_SQL = _with("""
SELECT CASE WHEN mn IS NULL OR prior - mn > 0.02 THEN 'error' ELSE 'ok' END AS status,
       mn AS min_share,
       CASE WHEN mn = s1 THEN 'visit_ts' WHEN mn = s2 THEN 'identity' WHEN mn = s3 THEN 'last_channel'
            WHEN mn = s4 THEN 'first_channel' WHEN mn = s5 THEN 'lsig_source' END AS min_column,
       prior
FROM (
  SELECT *, least(s1, s2, s3, s4, s5) AS mn,
         (SELECT min(value) FROM quality_history WHERE metric IN ('fill_visit_ts', 'fill_identity', 'fill_last_source', 'fill_first_source', 'fill_last_significant_source')
            AND run_ts = (SELECT max(run_ts) FROM quality_history
                          WHERE metric IN ('fill_visit_ts', 'fill_identity', 'fill_last_source', 'fill_first_source', 'fill_last_significant_source'))) AS prior
  FROM (
    SELECT count(visit_time)::DOUBLE / nullif(count(*), 0) AS s1,
           count(identity)::DOUBLE / nullif(count(*), 0) AS s2,
           count(last_channel)::DOUBLE / nullif(count(*), 0) AS s3,
           count(first_channel)::DOUBLE / nullif(count(*), 0) AS s4,
           count(lsig)::DOUBLE / nullif(count(*), 0) AS s5
    FROM (
      SELECT j.*,
             coalesce(last_value(CASE WHEN j.is_significant THEN j.last_channel END IGNORE NULLS)
                        OVER (PARTITION BY j.jkey ORDER BY j.visit_time, j.num, j.visit_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      j.last_channel) AS lsig
      FROM (SELECT vi.visit_id, vi.visit_time, vi.identity, vi.num,
                   coalesce(vi.identity, chr(0) || 'v_' || vi.visit_id) AS jkey,
                   c.last_channel, c.first_channel, c.is_significant
            FROM vi JOIN classified c USING (visit_id) WHERE vi.visit_time IS NOT NULL) j
    ) w
    WHERE visit_time >= TIMESTAMP '2025-09-01' AND visit_time < TIMESTAMP '2025-12-31'
  ) f
) g
""")

# Reference SQL by job name.
REFERENCE_SQL: dict[str, str] = {
}

