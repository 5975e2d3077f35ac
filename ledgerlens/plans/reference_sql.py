"""Plain SQL statements of what the queries compute, for cross-checking in DuckDB.

Each constant is a complete query over three views named ``raw_logs``,
``wallet_labels`` and ``opening_balances``. They restate every rule directly
(hex parsing, exact decimal scaling, exact half-away-from-zero rounding,
row-frame windows) so the Spark implementation can be compared against an
independent engine. ``REFERENCE_SQL`` maps query names to statements.
"""

from __future__ import annotations

from ledgerlens.config import DEFAULT

_C = DEFAULT
ZERO = _C.zero_address


def _digits(c: str) -> str:
    return f"regexp_replace({c}, '^0[xX]', '')"


def _hexlong(c: str) -> str:
    d = _digits(c)
    sig = f"ltrim({d}, '0')"
    return (
        f"(CASE WHEN {c} IS NULL OR {d} = '' THEN CAST(0 AS BIGINT) "
        f"WHEN NOT regexp_full_match({d}, '[0-9a-fA-F]+') OR length({sig}) > 16 THEN CAST(NULL AS BIGINT) "
        f"WHEN {sig} = '' THEN CAST(0 AS BIGINT) "
        f"ELSE TRY_CAST(CAST('0x' || {sig} AS UBIGINT) AS BIGINT) END)"
    )


def _amount(c: str) -> str:
    d = _digits(c)
    sig = f"ltrim({d}, '0')"
    padded = f"lpad({sig}, 26, '0')"
    units = (
        f"(CAST(CAST('0x' || substr({padded}, 1, 10) AS UBIGINT) AS HUGEINT) * CAST(18446744073709551616 AS HUGEINT)"
        f" + CAST(CAST('0x' || substr({padded}, 11, 16) AS UBIGINT) AS HUGEINT))"
    )
    digits = f"CAST({units} AS VARCHAR)"
    text = f"(CASE WHEN length({digits}) < 7 THEN lpad({digits}, 7, '0') ELSE {digits} END)"
    exact = f"CAST(left({text}, length({text}) - 6) || '.' || right({text}, 6) AS DECIMAL(38,6))"
    return (
        f"(CASE WHEN {c} IS NULL THEN CAST(0 AS DECIMAL(38,6)) "
        f"WHEN NOT regexp_full_match({d}, '[0-9a-fA-F]*') OR length({sig}) > 26 THEN CAST(NULL AS DECIMAL(38,6)) "
        f"ELSE {exact} END)"
    )


def _topic_address(i: int) -> str:
    return f"(CASE WHEN topics[{i + 1}] IS NOT NULL THEN '0x' || right(topics[{i + 1}], 40) END)"


def _round_ratio(num: str, den: str, factor: int = 1, places: int = 4) -> str:
    k = factor * 10**places
    n_u = f"CAST(abs({num}) * 1000000 AS HUGEINT)"
    d_u = f"CAST(({den}) * 1000000 AS HUGEINT)"
    q = f"(({n_u} * {2 * k} + {d_u}) // (2 * {d_u}))"
    return f"(CASE WHEN ({den}) > 0 THEN sign(CAST({num} AS DOUBLE)) * CAST({q} AS DOUBLE) / {float(10**places)} + 0.0 END)"


def _wallet_tier(c: str) -> str:
    return (
        f"(CASE WHEN {c} >= 10000000 THEN 'mega (>$10M)' WHEN {c} >= 1000000 THEN 'large ($1M-$10M)' "
        f"WHEN {c} >= 100000 THEN 'medium ($100K-$1M)' WHEN {c} >= 1000 THEN 'small ($1K-$100K)' "
        f"WHEN {c} > 0 THEN 'micro (<$1K)' ELSE 'empty (0)' END)"
    )


def _size_tier(c: str) -> str:
    return (
        f"(CASE WHEN {c} >= 10000000 THEN 'mega (>$10M)' WHEN {c} >= 1000000 THEN 'large ($1M-$10M)' "
        f"ELSE 'notable ($100K-$1M)' END)"
    )


_SECONDS = _hexlong("timeStamp")

KEPT_CTE = f"""kept AS (
  SELECT * FROM raw_logs
  WHERE lower(address) = '{_C.contract.lower()}'
    AND lower(topics[1]) = '{_C.transfer_topic.lower()}'
    AND {_hexlong("blockNumber")} BETWEEN {_C.from_block} AND {_C.to_block}
)"""

DECODE_SELECT = f"""SELECT
    {_hexlong("blockNumber")} AS block_number,
    make_timestamp({_SECONDS} * 1000000) AS timestamp,
    CAST(make_timestamp({_SECONDS} * 1000000) AS DATE) AS transfer_date,
    transactionHash AS tx_hash,
    {_hexlong("logIndex")} AS log_index,
    {_topic_address(1)} AS from_address,
    {_topic_address(2)} AS to_address,
    {_amount("data")} AS amount,
    coalesce({_topic_address(1)} = '{ZERO}', false) AS is_mint,
    coalesce({_topic_address(2)} = '{ZERO}', false) AS is_burn"""

LEDGER_CTES = f"""{KEPT_CTE},
decoded AS ({DECODE_SELECT} FROM kept),
transfers AS (
  SELECT
    md5(tx_hash || '-' || CAST(log_index AS VARCHAR)) AS transfer_id,
    block_number,
    timestamp AS block_timestamp,
    transfer_date,
    tx_hash,
    CAST(log_index AS INTEGER) AS log_index,
    lower(from_address) AS from_address,
    lower(to_address) AS to_address,
    amount,
    is_mint,
    is_burn,
    CASE WHEN is_mint THEN 'mint' WHEN is_burn THEN 'burn' ELSE 'transfer' END AS transfer_type
  FROM decoded
)"""

SUPPLY_CTES = f"""{LEDGER_CTES},
initial AS (SELECT coalesce(sum(balance), 0) AS initial_supply FROM opening_balances),
daily_supply AS (
  SELECT transfer_date,
    coalesce(sum(CASE WHEN is_mint THEN amount END), 0) AS daily_minted_amount,
    coalesce(sum(CASE WHEN is_burn THEN amount END), 0) AS daily_burned_amount
  FROM transfers WHERE is_mint OR is_burn GROUP BY transfer_date
),
supply_changes AS (
  SELECT transfer_date,
    CAST(daily_minted_amount AS DECIMAL(38,6)) AS daily_minted_amount,
    CAST(daily_burned_amount AS DECIMAL(38,6)) AS daily_burned_amount,
    CAST(daily_minted_amount - daily_burned_amount AS DECIMAL(38,6)) AS daily_net_change,
    CAST((SELECT initial_supply FROM initial)
      + sum(daily_minted_amount - daily_burned_amount) OVER (ORDER BY transfer_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS DECIMAL(38,6)) AS running_total_supply
  FROM daily_supply
),
daily_supply_metrics AS (
  SELECT *,
    CAST(sum(daily_net_change) OVER w7 AS DOUBLE) / count(daily_net_change) OVER w7 AS rolling_7d_avg_net_change,
    {_round_ratio("running_total_supply - lag(running_total_supply, 7) OVER w", "lag(running_total_supply, 7) OVER w", 100)}
      AS supply_growth_wow_pct
  FROM supply_changes
  WINDOW w AS (ORDER BY transfer_date), w7 AS (ORDER BY transfer_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

ACTIVITY_CTES = f"""{SUPPLY_CTES},
daily_transfer_summary AS (
  SELECT transfer_date, transfer_type,
    CAST(count(transfer_id) AS BIGINT) AS daily_tx_count,
    CAST(sum(amount) AS DECIMAL(38,6)) AS daily_volume,
    CAST(sum(amount) AS DOUBLE) / CASE WHEN count(amount) > 0 THEN count(amount) END AS avg_tx_size,
    CAST(count(DISTINCT from_address) AS BIGINT) AS unique_senders,
    CAST(count(DISTINCT to_address) AS BIGINT) AS unique_receivers
  FROM transfers GROUP BY transfer_date, transfer_type
),
pivoted AS (
  SELECT transfer_date,
    CAST(sum(daily_tx_count) AS BIGINT) AS total_tx_count,
    CAST(sum(daily_volume) AS DECIMAL(38,6)) AS total_volume,
    CAST(coalesce(sum(CASE WHEN transfer_type = 'transfer' THEN daily_tx_count END), 0) AS BIGINT) AS regular_tx_count,
    CAST(coalesce(sum(CASE WHEN transfer_type = 'mint' THEN daily_tx_count END), 0) AS BIGINT) AS mint_tx_count,
    CAST(coalesce(sum(CASE WHEN transfer_type = 'burn' THEN daily_tx_count END), 0) AS BIGINT) AS burn_tx_count,
    CAST(coalesce(sum(CASE WHEN transfer_type = 'transfer' THEN daily_volume END), 0) AS DECIMAL(38,6)) AS regular_volume,
    CAST(coalesce(sum(CASE WHEN transfer_type = 'mint' THEN daily_volume END), 0) AS DECIMAL(38,6)) AS mint_volume,
    CAST(coalesce(sum(CASE WHEN transfer_type = 'burn' THEN daily_volume END), 0) AS DECIMAL(38,6)) AS burn_volume,
    CAST(sum(unique_senders) AS BIGINT) AS unique_senders,
    CAST(sum(unique_receivers) AS BIGINT) AS unique_receivers
  FROM daily_transfer_summary GROUP BY transfer_date
),
daily_transfer_metrics AS (
  SELECT p.*,
    CASE WHEN p.total_tx_count > 0 THEN CAST(p.total_volume AS DOUBLE) / p.total_tx_count ELSE 0.0 END AS avg_transfer_size,
    s.running_total_supply,
    {_round_ratio("p.total_volume", "s.running_total_supply")} AS velocity
  FROM pivoted p LEFT JOIN supply_changes s USING (transfer_date)
)"""

WALLET_CTES = f"""{ACTIVITY_CTES},
opening AS (SELECT lower(address) AS wallet_address, CAST(balance AS DECIMAL(38,6)) AS starting_balance FROM opening_balances),
sent AS (
  SELECT from_address AS wallet_address, count(*) AS tx_sent_count, sum(amount) AS total_sent_amount,
    min(block_timestamp) AS first_sent, max(block_timestamp) AS last_sent
  FROM transfers GROUP BY from_address
),
received AS (
  SELECT to_address AS wallet_address, count(*) AS tx_received_count, sum(amount) AS total_received_amount,
    min(block_timestamp) AS first_received, max(block_timestamp) AS last_received
  FROM transfers GROUP BY to_address
),
flows AS (
  SELECT coalesce(s.wallet_address, r.wallet_address) AS wallet_address,
    coalesce(tx_sent_count, 0) AS tx_sent_count, coalesce(total_sent_amount, 0) AS total_sent_amount,
    coalesce(tx_received_count, 0) AS tx_received_count, coalesce(total_received_amount, 0) AS total_received_amount,
    least(first_sent, first_received) AS first_active_at, greatest(last_sent, last_received) AS last_active_at
  FROM sent s FULL OUTER JOIN received r ON s.wallet_address = r.wallet_address
),
wallet_activity AS (
  SELECT coalesce(f.wallet_address, o.wallet_address) AS wallet_address,
    CAST(coalesce(o.starting_balance, 0) AS DECIMAL(38,6)) AS starting_balance,
    CAST(coalesce(f.tx_sent_count, 0) AS BIGINT) AS tx_sent_count,
    CAST(coalesce(f.total_sent_amount, 0) AS DECIMAL(38,6)) AS total_sent_amount,
    CAST(coalesce(f.tx_received_count, 0) AS BIGINT) AS tx_received_count,
    CAST(coalesce(f.total_received_amount, 0) AS DECIMAL(38,6)) AS total_received_amount,
    CAST(coalesce(f.tx_sent_count, 0) + coalesce(f.tx_received_count, 0) AS BIGINT) AS total_tx_count,
    CAST(coalesce(o.starting_balance, 0) + coalesce(f.total_received_amount, 0) - coalesce(f.total_sent_amount, 0) AS DECIMAL(38,6))
      AS current_balance,
    f.first_active_at, f.last_active_at,
    CAST(date_diff('day', CAST(f.first_active_at AS DATE), CAST(f.last_active_at AS DATE)) AS INTEGER) AS account_age_days
  FROM flows f FULL OUTER JOIN opening o ON f.wallet_address = o.wallet_address
),
dim_wallets AS (
  SELECT a.wallet_address, coalesce(l.label, 'Unknown') AS wallet_label, {_wallet_tier("a.current_balance")} AS wallet_tier,
    a.starting_balance, a.tx_sent_count, a.total_sent_amount, a.tx_received_count, a.total_received_amount,
    a.total_tx_count, a.current_balance, a.first_active_at, a.last_active_at, a.account_age_days
  FROM wallet_activity a LEFT JOIN wallet_labels l ON lower(l.address) = lower(a.wallet_address)
),
holders AS (SELECT wallet_address, current_balance AS balance, total_tx_count FROM wallet_activity WHERE current_balance > 0),
wallet_concentration AS (
  SELECT wallet_address, balance, total_tx_count,
    CAST((SELECT coalesce(sum(balance), 0) FROM holders) AS DECIMAL(38,6)) AS total_supply,
    CAST(row_number() OVER (ORDER BY balance DESC, wallet_address ASC NULLS LAST, total_tx_count ASC) AS INTEGER) AS balance_rank,
    {_round_ratio("balance", "(SELECT coalesce(sum(balance), 0) FROM holders)", 100)} AS share_pct,
    {_wallet_tier("balance")} AS wallet_tier
  FROM holders
)"""

COMPLIANCE_CTES = f"""{WALLET_CTES},
large_transactions AS (
  SELECT t.transfer_id, t.block_number, t.block_timestamp, t.transfer_date, t.tx_hash, t.log_index,
    t.from_address, t.to_address, t.amount, t.transfer_type,
    coalesce(lf.label, 'Unknown') AS from_label, coalesce(lt.label, 'Unknown') AS to_label,
    {_size_tier("t.amount")} AS size_tier
  FROM transfers t
  LEFT JOIN wallet_labels lf ON lower(lf.address) = lower(t.from_address)
  LEFT JOIN wallet_labels lt ON lower(lt.address) = lower(t.to_address)
  WHERE t.amount >= {_C.large_threshold}
),
threshold_counts AS (
  SELECT CAST(count(*) FILTER (WHERE amount >= 100000) AS BIGINT) AS gt_100k,
    CAST(count(*) FILTER (WHERE amount >= 1000000) AS BIGINT) AS gt_1m,
    CAST(count(*) FILTER (WHERE amount >= 10000000) AS BIGINT) AS gt_10m
  FROM large_transactions
)"""


def _q(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


DECODE_TRANSFER_LOGS = f"{DECODE_SELECT} FROM raw_logs"
FILTER_TRANSFER_LOGS = _q(KEPT_CTE, "SELECT * FROM kept")
INGEST_TRANSFER_LOGS = _q(f"{KEPT_CTE}, decoded AS ({DECODE_SELECT} FROM kept)", "SELECT * FROM decoded")
STAGE_TRANSFERS = _q(LEDGER_CTES, "SELECT * FROM transfers")
LAND_RAW_LOG_BATCHES = "SELECT * FROM raw_logs"

LEDGER_SUMMARY = _q(
    LEDGER_CTES,
    """SELECT CAST(count(*) AS BIGINT) AS total_transfers,
  CAST(count(*) FILTER (WHERE is_mint) AS BIGINT) AS mint_count,
  CAST(count(*) FILTER (WHERE is_burn) AS BIGINT) AS burn_count,
  CAST(count(*) - count(*) FILTER (WHERE is_mint) - count(*) FILTER (WHERE is_burn) AS BIGINT) AS regular_count,
  CAST(sum(amount) AS DECIMAL(38,6)) AS total_volume,
  CAST(count(DISTINCT from_address) AS BIGINT) AS unique_senders,
  CAST(count(DISTINCT to_address) AS BIGINT) AS unique_receivers,
  min(transfer_date) AS first_date, max(transfer_date) AS last_date
FROM decoded""",
)

STACK_TRANSFER_ADDRESSES = _q(
    LEDGER_CTES,
    """SELECT transfer_id, tx_hash, 'from_address' AS column_name, from_address AS address FROM transfers
UNION ALL
SELECT transfer_id, tx_hash, 'to_address' AS column_name, to_address AS address FROM transfers""",
)

UPSERT_TRANSFERS = _q(
    LEDGER_CTES,
    """SELECT * EXCLUDE (_pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY transfer_id ORDER BY block_number DESC) AS _pick FROM transfers
  WHERE transfer_id IS NOT NULL
) WHERE _pick = 1""",
)

QUARANTINE_MALFORMED_LOGS = _q(
    KEPT_CTE,
    f"""SELECT * FROM (
  SELECT *, CASE WHEN coalesce(len(topics), 0) < 3 THEN 'missing_topics'
    WHEN data IS NOT NULL AND (NOT regexp_full_match({_digits("data")}, '[0-9a-fA-F]*')
      OR length(ltrim({_digits("data")}, '0')) > 26) THEN 'bad_amount' END AS reason
  FROM kept
) WHERE reason IS NOT NULL""",
)

LOAD_TRANSFERS_TABLE = _q(
    f"{KEPT_CTE}, decoded AS ({DECODE_SELECT} FROM kept)",
    """SELECT 'raw_transfers' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  ['block_number', 'timestamp', 'transfer_date', 'tx_hash', 'log_index', 'from_address', 'to_address', 'amount',
   'is_mint', 'is_burn'] AS column_names
FROM decoded""",
)

SUPPLY_CHANGES = _q(SUPPLY_CTES, "SELECT * FROM supply_changes")
DAILY_SUPPLY_METRICS = _q(SUPPLY_CTES, "SELECT * FROM daily_supply_metrics")
SUPPLY_GROWTH_SERIES = _q(
    SUPPLY_CTES,
    "SELECT transfer_date, supply_growth_wow_pct FROM daily_supply_metrics WHERE supply_growth_wow_pct IS NOT NULL",
)
NET_CHANGE_DIRECTION = _q(
    SUPPLY_CTES,
    """SELECT transfer_date, daily_minted_amount, daily_burned_amount, daily_net_change,
  CASE WHEN daily_net_change >= 0 THEN 'Positive' ELSE 'Negative' END AS direction
FROM daily_supply_metrics""",
)
TRAILING_SUPPLY = _q(
    SUPPLY_CTES + ",\nrecent AS (SELECT * FROM daily_supply_metrics ORDER BY transfer_date DESC LIMIT 7)",
    """SELECT CAST(coalesce(sum(daily_minted_amount), 0) AS DECIMAL(38,6)) AS minted_7d,
  CAST(coalesce(sum(daily_burned_amount), 0) AS DECIMAL(38,6)) AS burned_7d,
  CAST(CAST(coalesce(sum(daily_minted_amount), 0) AS DECIMAL(38,6)) AS DOUBLE) / 7.0 AS avg_daily_minted,
  CAST(CAST(coalesce(sum(daily_burned_amount), 0) AS DECIMAL(38,6)) AS DOUBLE) / 7.0 AS avg_daily_burned,
  coalesce(CAST(sum(daily_net_change) AS DOUBLE) / CASE WHEN count(daily_net_change) > 0 THEN count(daily_net_change) END, 0.0)
    AS net_change_mean
FROM recent""",
)

DAILY_TRANSFER_SUMMARY = _q(ACTIVITY_CTES, "SELECT * FROM daily_transfer_summary")
DAILY_TRANSFER_METRICS = _q(ACTIVITY_CTES, "SELECT * FROM daily_transfer_metrics")
TRAILING_ACTIVITY = _q(
    ACTIVITY_CTES + ",\nrecent AS (SELECT * FROM daily_transfer_metrics ORDER BY transfer_date DESC LIMIT 7)",
    """SELECT
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(total_volume) AS DOUBLE) / CASE WHEN count(total_volume) > 0 THEN count(total_volume) END END
    AS avg_daily_volume,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(total_tx_count) AS DOUBLE) / count(*) END AS avg_daily_tx_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(CAST(velocity AS DECIMAL(20,4))) AS DOUBLE)
    / CASE WHEN count(velocity) > 0 THEN count(velocity) END END AS avg_velocity,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(unique_senders) AS DOUBLE) / count(*) END AS avg_unique_senders,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(unique_receivers) AS DOUBLE) / count(*) END AS avg_unique_receivers
FROM recent""",
)

WALLET_ACTIVITY = _q(WALLET_CTES, "SELECT * FROM wallet_activity")
DIM_WALLETS = _q(WALLET_CTES, "SELECT * FROM dim_wallets")
WALLET_CONCENTRATION = _q(WALLET_CTES, "SELECT * FROM wallet_concentration")
TIER_DISTRIBUTION = _q(
    WALLET_CTES,
    """SELECT wallet_tier, wallet_count, total_balance,
  CAST(wallet_count AS DOUBLE) / CAST(sum(wallet_count) OVER () AS DOUBLE) * 100.0 AS count_pct,
  CAST(total_balance AS DOUBLE) / CAST(sum(total_balance) OVER () AS DOUBLE) * 100.0 AS balance_pct
FROM (SELECT wallet_tier, CAST(count(*) AS BIGINT) AS wallet_count, CAST(sum(balance) AS DECIMAL(38,6)) AS total_balance
      FROM wallet_concentration GROUP BY wallet_tier)""",
)
TOP_WALLETS = _q(
    WALLET_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY current_balance DESC, wallet_address ASC NULLS LAST, wallet_label ASC)
    AS INTEGER) AS position,
  wallet_address, wallet_label, wallet_tier, current_balance, total_tx_count, account_age_days
FROM dim_wallets ORDER BY current_balance DESC, wallet_address ASC NULLS LAST, wallet_label ASC LIMIT 20""",
)

_TOP_HOLDERS = """SELECT c.balance_rank, c.wallet_address, c.balance, c.share_pct, c.wallet_tier, d.wallet_label,
  CASE WHEN d.wallet_label IS NULL OR d.wallet_label = 'Unknown' THEN substr(c.wallet_address, 1, 10) || '...'
    ELSE d.wallet_label END AS display_name
FROM wallet_concentration c LEFT JOIN dim_wallets d ON c.wallet_address = d.wallet_address
WHERE c.balance_rank <= {k}"""
TOP_HOLDERS = _q(WALLET_CTES, _TOP_HOLDERS.format(k=20))

_GINI = (
    "CASE WHEN count(*) > 0 AND sum(balance) > 0 THEN (CAST(count(*) AS DOUBLE) + 1.0) / CAST(count(*) AS DOUBLE)"
    " - 2.0 * CAST(sum(CAST(balance_rank AS DECIMAL(20,0)) * balance) AS DOUBLE)"
    " / (CAST(count(*) AS DOUBLE) * CAST(sum(balance) AS DOUBLE)) ELSE 0.0 END"
)
CONCENTRATION_KPIS = _q(
    WALLET_CTES,
    f"""SELECT CAST(count(*) AS BIGINT) AS holder_count,
  CAST(coalesce(sum(balance), 0) AS DECIMAL(38,6)) AS total_supply,
  CASE WHEN sum(balance) > 0 THEN CAST(coalesce(sum(balance) FILTER (WHERE balance_rank <= 10), 0) AS DOUBLE)
    / CAST(sum(balance) AS DOUBLE) * 100.0 ELSE 0.0 END AS top10_share,
  CASE WHEN sum(balance) > 0 THEN CAST(coalesce(sum(balance) FILTER (WHERE balance_rank <= 50), 0) AS DOUBLE)
    / CAST(sum(balance) AS DOUBLE) * 100.0 ELSE 0.0 END AS top50_share,
  {_GINI} AS gini,
  CAST(coalesce(sum(CAST(share_pct AS DECIMAL(12,4)) * CAST(share_pct AS DECIMAL(12,4))), 0) AS DOUBLE) AS hhi
FROM wallet_concentration""",
)

LARGE_TRANSACTIONS = _q(COMPLIANCE_CTES, "SELECT * FROM large_transactions")
THRESHOLD_COUNTS = _q(COMPLIANCE_CTES, "SELECT * FROM threshold_counts")
DAILY_LARGE_ACTIVITY = _q(
    COMPLIANCE_CTES,
    """SELECT transfer_date, CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(amount) AS DECIMAL(38,6)) AS total_volume
FROM large_transactions GROUP BY transfer_date""",
)
DAILY_LARGE_BY_TIER = _q(
    COMPLIANCE_CTES,
    "SELECT transfer_date, size_tier, CAST(count(*) AS BIGINT) AS tx_count FROM large_transactions GROUP BY transfer_date, size_tier",
)
TOP_TRANSFERS = _q(
    COMPLIANCE_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY amount DESC, transfer_id ASC, from_label ASC, to_label ASC) AS INTEGER) AS position,
  transfer_date, tx_hash, transfer_id, from_label, to_label, amount, size_tier
FROM large_transactions ORDER BY amount DESC, transfer_id ASC, from_label ASC, to_label ASC LIMIT 20""",
)
HEALTH_KPIS = _q(
    COMPLIANCE_CTES,
    """SELECT c.gt_100k, c.gt_1m, c.gt_10m, m.transfer_date AS latest_date, m.avg_transfer_size, m.velocity,
  m.unique_senders, m.unique_receivers
FROM threshold_counts c LEFT JOIN (SELECT * FROM daily_transfer_metrics ORDER BY transfer_date DESC LIMIT 1) m ON true""",
)
SUPPLY_KPIS = _q(
    WALLET_CTES,
    """SELECT CAST(coalesce(l.running_total_supply, 0) AS DECIMAL(38,6)) AS current_supply,
  coalesce(l.supply_growth_wow_pct, 0.0) AS growth_wow_pct,
  coalesce(l.rolling_7d_avg_net_change, 0.0) AS rolling_7d_avg_net_change,
  (SELECT CAST(count(*) FILTER (WHERE current_balance > 0) AS BIGINT) FROM dim_wallets) AS active_holders,
  w.weekly_minted, w.weekly_burned,
  CAST(w.weekly_minted AS DOUBLE) / 7.0 AS avg_7d_minted, CAST(w.weekly_burned AS DOUBLE) / 7.0 AS avg_7d_burned
FROM (SELECT CAST(coalesce(sum(daily_minted_amount), 0) AS DECIMAL(38,6)) AS weekly_minted,
             CAST(coalesce(sum(daily_burned_amount), 0) AS DECIMAL(38,6)) AS weekly_burned
      FROM (SELECT * FROM daily_supply_metrics ORDER BY transfer_date DESC LIMIT 7)) w
LEFT JOIN (SELECT * FROM daily_supply_metrics ORDER BY transfer_date DESC LIMIT 1) l ON true""",
)
SUPPLY_RECONCILIATION = _q(
    WALLET_CTES,
    f"""SELECT CAST(i.initial_supply AS DECIMAL(38,6)) AS initial_supply,
  CAST(coalesce((SELECT running_total_supply FROM supply_changes ORDER BY transfer_date DESC LIMIT 1), i.initial_supply)
    AS DECIMAL(38,6)) AS latest_running_supply,
  (SELECT CAST(coalesce(sum(current_balance), 0) AS DECIMAL(38,6)) FROM wallet_activity) AS total_balance_all,
  (SELECT CAST(coalesce(sum(current_balance) FILTER (WHERE coalesce(wallet_address <> '{ZERO}', true)), 0) AS DECIMAL(38,6))
     FROM wallet_activity) AS total_balance_nonzero,
  (SELECT CAST(coalesce(sum(current_balance) FILTER (WHERE wallet_address = '{ZERO}'), 0) AS DECIMAL(38,6))
     FROM wallet_activity) AS zero_address_balance
FROM initial i""",
)

_CHECK_ON_TRANSFERS = "SELECT {cols} FROM transfers WHERE {cond}"
CHECK_UNIQUE_TRANSFER_ID = _q(
    LEDGER_CTES,
    "SELECT transfer_id, CAST(count(*) AS BIGINT) AS n_records FROM transfers WHERE transfer_id IS NOT NULL "
    "GROUP BY transfer_id HAVING count(*) > 1",
)
CHECK_NOT_NULL_TRANSFERS = _q(
    LEDGER_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, transfer_id, tx_hash, log_index FROM transfers WHERE {c} IS NULL"
        for c in (
            "transfer_id", "block_number", "block_timestamp", "transfer_date", "tx_hash", "log_index",
            "from_address", "to_address", "amount", "is_mint", "is_burn", "transfer_type",
        )
    ),
)
CHECK_TRANSFER_TYPE_VALUES = _q(
    LEDGER_CTES,
    "SELECT transfer_type, CAST(count(*) AS BIGINT) AS n_records FROM transfers "
    "WHERE transfer_type IS NOT NULL AND transfer_type NOT IN ('mint', 'burn', 'transfer') GROUP BY transfer_type",
)
NON_NEGATIVE_AMOUNTS_BODY = _CHECK_ON_TRANSFERS.format(cols="transfer_id, tx_hash, log_index, amount", cond="amount < 0")
MINT_SOURCE_BODY = _CHECK_ON_TRANSFERS.format(
    cols="transfer_id, tx_hash, from_address, is_mint", cond=f"is_mint AND coalesce(from_address <> '{ZERO}', true)"
)
BURN_TARGET_BODY = _CHECK_ON_TRANSFERS.format(
    cols="transfer_id, tx_hash, to_address, is_burn", cond=f"is_burn AND coalesce(to_address <> '{ZERO}', true)"
)
NOT_MINT_AND_BURN_BODY = _CHECK_ON_TRANSFERS.format(
    cols="transfer_id, tx_hash, from_address, to_address, is_mint, is_burn", cond="is_mint AND is_burn"
)
ADDRESS_FORMAT_BODY = """SELECT transfer_id, tx_hash, 'from_address' AS column_name, from_address AS bad_value FROM transfers
WHERE length(from_address) <> 42 OR substr(from_address, 1, 2) <> '0x'
UNION ALL
SELECT transfer_id, tx_hash, 'to_address' AS column_name, to_address AS bad_value FROM transfers
WHERE length(to_address) <> 42 OR substr(to_address, 1, 2) <> '0x'"""
TX_HASH_FORMAT_BODY = (
    "SELECT transfer_id, tx_hash, CAST(length(tx_hash) AS INTEGER) AS actual_length FROM transfers "
    "WHERE length(tx_hash) <> 66 OR substr(tx_hash, 1, 2) <> '0x'"
)
CHECK_NON_NEGATIVE_AMOUNTS = _q(LEDGER_CTES, NON_NEGATIVE_AMOUNTS_BODY)
CHECK_MINT_SOURCE = _q(LEDGER_CTES, MINT_SOURCE_BODY)
CHECK_BURN_TARGET = _q(LEDGER_CTES, BURN_TARGET_BODY)
CHECK_NOT_MINT_AND_BURN = _q(LEDGER_CTES, NOT_MINT_AND_BURN_BODY)
CHECK_ADDRESS_FORMAT = _q(LEDGER_CTES, ADDRESS_FORMAT_BODY)
CHECK_TX_HASH_FORMAT = _q(LEDGER_CTES, TX_HASH_FORMAT_BODY)
CHECK_UNIQUE_WALLETS = _q(
    WALLET_CTES,
    "SELECT wallet_address, CAST(count(*) AS BIGINT) AS n_records FROM dim_wallets WHERE wallet_address IS NOT NULL "
    "GROUP BY wallet_address HAVING count(*) > 1",
)

CHUNK_BLOCK_RANGES = _q(
    KEPT_CTE
    + f""",
chunks AS (
  SELECT CAST(i AS INTEGER) AS chunk_id, CAST({_C.from_block} + i * {_C.chunk_size} AS BIGINT) AS chunk_start,
    CAST(least({_C.from_block} + i * {_C.chunk_size} + {_C.chunk_size - 1}, {_C.to_block}) AS BIGINT) AS chunk_end
  FROM range(0, {(_C.to_block - _C.from_block) // _C.chunk_size + 1}) t(i)
),
counts AS (
  SELECT CAST(({_hexlong("blockNumber")} - {_C.from_block}) // {_C.chunk_size} AS INTEGER) AS chunk_id, count(*) AS n
  FROM kept GROUP BY 1
)""",
    """SELECT c.chunk_id, c.chunk_start, c.chunk_end, CAST(coalesce(n, 0) AS BIGINT) AS log_count,
  CAST(sum(coalesce(n, 0)) OVER (ORDER BY c.chunk_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM chunks c LEFT JOIN counts USING (chunk_id)""",
)

RESOLVE_DATE_BLOCKS = f"""WITH blocks AS (
  SELECT {_hexlong("blockNumber")} AS block_number, min({_SECONDS}) AS secs FROM raw_logs GROUP BY 1
),
dates AS (
  SELECT CAST(d AS DATE) AS resolve_date, epoch(CAST(d AS DATE)) AS m
  FROM range(DATE '{_C.window_start}', DATE '{_C.window_end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT resolve_date,
  (SELECT min(block_number) FROM blocks WHERE secs >= m) AS block_after,
  (SELECT max(block_number) FROM blocks WHERE secs <= m) AS block_before
FROM dates"""

WALLET_DAILY_BALANCES = _q(
    LEDGER_CTES
    + """,
opening_sum AS (
  SELECT lower(address) AS wallet_address, coalesce(sum(balance), 0) AS opening FROM opening_balances
  WHERE address IS NOT NULL GROUP BY 1
),
sides AS (
  SELECT from_address AS wallet_address, transfer_date, CAST(NULL AS DECIMAL(38,6)) AS rcv, amount AS snt FROM transfers
  UNION ALL
  SELECT to_address, transfer_date, amount, NULL FROM transfers
),
daily AS (
  SELECT wallet_address, transfer_date, CAST(coalesce(sum(rcv), 0) AS DECIMAL(38,6)) AS daily_received,
    CAST(coalesce(sum(snt), 0) AS DECIMAL(38,6)) AS daily_sent
  FROM sides WHERE wallet_address IS NOT NULL GROUP BY 1, 2
)""",
    """SELECT d.wallet_address, d.transfer_date, d.daily_received, d.daily_sent,
  CAST(coalesce(o.opening, 0) + sum(d.daily_received - d.daily_sent) OVER (
    PARTITION BY d.wallet_address ORDER BY d.transfer_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6))
    AS end_of_day_balance
FROM daily d LEFT JOIN opening_sum o USING (wallet_address)""",
)

DAILY_HOLDER_CONCENTRATION = (
    WALLET_DAILY_BALANCES.replace("\nSELECT d.wallet_address,", ",\nbalances AS (SELECT d.wallet_address,", 1)
    + """),
days AS (SELECT DISTINCT transfer_date FROM transfers WHERE transfer_date IS NOT NULL),
wallets AS (SELECT wallet_address FROM opening_sum UNION SELECT wallet_address FROM balances),
at_day AS (
  SELECT y.transfer_date, w.wallet_address,
    coalesce((SELECT b.end_of_day_balance FROM balances b WHERE b.wallet_address = w.wallet_address
              AND b.transfer_date <= y.transfer_date ORDER BY b.transfer_date DESC LIMIT 1),
             (SELECT o.opening FROM opening_sum o WHERE o.wallet_address = w.wallet_address), 0) AS balance
  FROM days y CROSS JOIN wallets w
),
ranked AS (
  SELECT transfer_date, balance,
    row_number() OVER (PARTITION BY transfer_date ORDER BY balance DESC, wallet_address) AS balance_rank
  FROM at_day WHERE balance > 0
)
SELECT y.transfer_date,
  CAST(count(r.balance) AS BIGINT) AS holder_count,
  CAST(coalesce(sum(r.balance), 0) AS DECIMAL(38,6)) AS held_supply,
  CASE WHEN coalesce(sum(r.balance), 0) > 0 THEN CAST(sum(r.balance) FILTER (WHERE r.balance_rank <= 10) AS DOUBLE)
    / CAST(sum(r.balance) AS DOUBLE) * 100.0 ELSE 0.0 END AS top10_share,
  CASE WHEN count(r.balance) > 0 AND sum(r.balance) > 0 THEN (CAST(count(r.balance) AS DOUBLE) + 1.0) / CAST(count(r.balance) AS DOUBLE)
    - 2.0 * CAST(sum(CAST(r.balance_rank AS DECIMAL(20,0)) * r.balance) AS DOUBLE)
    / (CAST(count(r.balance) AS DOUBLE) * CAST(sum(r.balance) AS DOUBLE)) ELSE 0.0 END AS gini
FROM days y LEFT JOIN ranked r USING (transfer_date)
GROUP BY y.transfer_date"""
)

_MODEL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, CAST(count(*) AS BIGINT) AS row_count FROM {m}"
    for m in (
        "decoded", "transfers", "daily_transfer_summary", "supply_changes", "wallet_activity", "dim_wallets",
        "daily_supply_metrics", "daily_transfer_metrics", "large_transactions", "wallet_concentration",
    )
)
BUILD_LEDGER_MODELS = _q(COMPLIANCE_CTES, _MODEL_COUNTS)

SPLIT_DENSE_RANGES = f"""WITH RECURSIVE {KEPT_CTE},
blocks AS (SELECT {_hexlong("blockNumber")} AS b FROM kept),
chunks AS (
  SELECT CAST({_C.from_block} + i * {_C.chunk_size} AS BIGINT) AS lo,
    CAST(least({_C.from_block} + i * {_C.chunk_size} + {_C.chunk_size - 1}, {_C.to_block}) AS BIGINT) AS hi
  FROM range(0, {(_C.to_block - _C.from_block) // _C.chunk_size + 1}) t(i)
),
tree(lo, hi, depth) AS (
  SELECT lo, hi, 0 FROM chunks
  UNION ALL
  SELECT h.lo, h.hi, t.depth + 1
  FROM tree t
  CROSS JOIN LATERAL (
    SELECT t.lo AS lo, t.lo + (t.hi - t.lo + 1) // 2 - 1 AS hi
    UNION ALL
    SELECT t.lo + (t.hi - t.lo + 1) // 2 AS lo, t.hi AS hi
  ) h
  WHERE t.hi - t.lo + 1 > {_C.split_min_span}
    AND (SELECT count(*) FROM blocks WHERE b BETWEEN t.lo AND t.hi) >= {_C.split_ceiling}
),
counted AS (SELECT lo, hi, depth, (SELECT count(*) FROM blocks WHERE b BETWEEN lo AND hi) AS n FROM tree)
SELECT CAST(lo AS BIGINT) AS range_start, CAST(hi AS BIGINT) AS range_end, CAST(n AS BIGINT) AS log_count,
  CAST(depth AS INTEGER) AS depth, n >= {_C.split_ceiling} AS saturated
FROM counted
WHERE NOT (n >= {_C.split_ceiling} AND hi - lo + 1 > {_C.split_min_span})"""

STREAM_WALLET_BALANCES = _q(
    LEDGER_CTES
    + """,
opening_sum AS (
  SELECT lower(address) AS wallet_address, coalesce(sum(balance), 0) AS starting_balance FROM opening_balances
  WHERE address IS NOT NULL GROUP BY 1
),
sides AS (
  SELECT from_address AS wallet_address, 1 AS sent, 0 AS received, -coalesce(amount, 0) AS flow FROM transfers
  UNION ALL
  SELECT to_address, 0, 1, coalesce(amount, 0) FROM transfers
),
state AS (
  SELECT wallet_address, sum(sent) AS tx_sent_count, sum(received) AS tx_received_count, sum(flow) AS net_flow
  FROM sides WHERE wallet_address IS NOT NULL GROUP BY 1
)""",
    """SELECT coalesce(s.wallet_address, o.wallet_address) AS wallet_address,
  CAST(coalesce(o.starting_balance, 0) AS DECIMAL(38,6)) AS starting_balance,
  CAST(coalesce(s.tx_sent_count, 0) AS BIGINT) AS tx_sent_count,
  CAST(coalesce(s.tx_received_count, 0) AS BIGINT) AS tx_received_count,
  CAST(coalesce(o.starting_balance, 0) + coalesce(s.net_flow, 0) AS DECIMAL(38,6)) AS current_balance
FROM state s FULL OUTER JOIN opening_sum o ON s.wallet_address = o.wallet_address""",
)

# The declared checks restated: (model, unique columns, not-NULL columns).
_DECLARED = (
    ("transfers", ("transfer_id",), (
        "transfer_id", "block_number", "block_timestamp", "transfer_date", "tx_hash", "log_index",
        "from_address", "to_address", "amount", "is_mint", "is_burn", "transfer_type")),
    ("daily_transfer_summary", (), ("transfer_date", "transfer_type", "daily_tx_count", "daily_volume")),
    ("supply_changes", ("transfer_date",), ("transfer_date", "running_total_supply")),
    ("daily_supply_metrics", ("transfer_date",), ("transfer_date", "running_total_supply")),
    ("wallet_activity", ("wallet_address",), ("wallet_address", "total_tx_count")),
    ("wallet_concentration", ("wallet_address",), ("wallet_address", "balance_rank")),
    ("dim_wallets", ("wallet_address",), ("wallet_address", "wallet_label")),
    ("daily_transfer_metrics", ("transfer_date",), ("transfer_date", "total_tx_count")),
    ("large_transactions", ("transfer_id",), ("transfer_id", "amount")),
)
_ASSERTIONS = (
    ("non_negative_amounts", NON_NEGATIVE_AMOUNTS_BODY),
    ("mint_source", MINT_SOURCE_BODY),
    ("burn_target", BURN_TARGET_BODY),
    ("not_mint_and_burn", NOT_MINT_AND_BURN_BODY),
    ("address_format", ADDRESS_FORMAT_BODY),
    ("tx_hash_format", TX_HASH_FORMAT_BODY),
)


def _quality_rows() -> list[str]:
    rows = []
    for model, unique, not_null in _DECLARED:
        for c in not_null:
            rows.append(f"SELECT '{model}', 'not_null', '{c}', (SELECT count(*) FROM {model} WHERE {c} IS NULL)")
        for c in unique:
            rows.append(
                f"SELECT '{model}', 'unique', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {model} "
                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
            )
    rows.append(
        "SELECT 'transfers', 'accepted_values', 'transfer_type', (SELECT count(DISTINCT transfer_type) FROM transfers "
        "WHERE transfer_type NOT IN ('mint', 'burn', 'transfer'))"
    )
    for name, body in _ASSERTIONS:
        rows.append(f"SELECT 'transfers', '{name}', '', (SELECT count(*) FROM ({body}))")
    return rows


QUALITY_REPORT = _q(
    COMPLIANCE_CTES + ",\nchecks(model, check_name, column_name, failures) AS (\n" + "\nUNION ALL\n".join(_quality_rows()) + "\n)",
    "SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks",
)

HOURLY_TRANSFER_ACTIVITY = _q(
    LEDGER_CTES,
    """SELECT CAST(dayofweek(CAST(block_timestamp AS DATE)) + 1 AS INTEGER) AS weekday,
  CAST(hour(block_timestamp) AS INTEGER) AS hour_of_day,
  CAST(count(*) AS BIGINT) AS transfer_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS total_volume,
  CAST(count(DISTINCT transfer_date) AS BIGINT) AS active_days
FROM transfers WHERE block_timestamp IS NOT NULL GROUP BY 1, 2""",
)

HOLDER_CHURN = (
    WALLET_DAILY_BALANCES.replace("\nSELECT d.wallet_address,", ",\nbalances AS (SELECT d.wallet_address,", 1)
    + """),
days AS (SELECT DISTINCT transfer_date FROM transfers WHERE transfer_date IS NOT NULL),
steps AS (
  SELECT b.transfer_date,
    coalesce(lag(b.end_of_day_balance) OVER (PARTITION BY b.wallet_address ORDER BY b.transfer_date), o.opening, 0) AS before,
    b.end_of_day_balance AS after
  FROM balances b LEFT JOIN opening_sum o USING (wallet_address)
),
changes AS (
  SELECT transfer_date, count(*) FILTER (WHERE before <= 0 AND after > 0) AS n_in,
    count(*) FILTER (WHERE before > 0 AND after <= 0) AS n_out
  FROM steps GROUP BY transfer_date
)
SELECT y.transfer_date, CAST(coalesce(n_in, 0) AS BIGINT) AS new_holders,
  CAST(coalesce(n_out, 0) AS BIGINT) AS exited_holders,
  CAST(coalesce(n_in, 0) - coalesce(n_out, 0) AS BIGINT) AS net_holder_change
FROM days y LEFT JOIN changes USING (transfer_date)"""
)

LARGE_TRANSFER_COUNTERPARTIES = _q(
    COMPLIANCE_CTES,
    """SELECT label, CAST(sum(sent) AS BIGINT) AS sent_count, CAST(coalesce(sum(sent_volume), 0) AS DECIMAL(38,6)) AS sent_volume,
  CAST(sum(received) AS BIGINT) AS received_count,
  CAST(coalesce(sum(received_volume), 0) AS DECIMAL(38,6)) AS received_volume
FROM (
  SELECT from_label AS label, 1 AS sent, amount AS sent_volume, 0 AS received, CAST(NULL AS DECIMAL(38,6)) AS received_volume
  FROM large_transactions
  UNION ALL
  SELECT to_label, 0, NULL, 1, amount FROM large_transactions
) GROUP BY label""",
)

EXCHANGE_NET_FLOWS = _q(
    LEDGER_CTES
    + """,
exchanges AS (
  SELECT DISTINCT lower(address) AS wallet_address, label AS exchange_label FROM wallet_labels
  WHERE contains(lower(label), 'exchange')
),
sides AS (
  SELECT transfer_date, from_address AS wallet_address, CAST(0 AS DECIMAL(38,6)) AS inflow,
    coalesce(amount, 0) AS outflow, 0 AS n_in, 1 AS n_out FROM transfers
  UNION ALL
  SELECT transfer_date, to_address, coalesce(amount, 0), CAST(0 AS DECIMAL(38,6)), 1, 0 FROM transfers
)""",
    """SELECT transfer_date, exchange_label, CAST(sum(n_in) AS BIGINT) AS inflow_count,
  CAST(sum(inflow) AS DECIMAL(38,6)) AS inflow, CAST(sum(n_out) AS BIGINT) AS outflow_count,
  CAST(sum(outflow) AS DECIMAL(38,6)) AS outflow, CAST(sum(inflow) - sum(outflow) AS DECIMAL(38,6)) AS net_flow
FROM sides JOIN exchanges USING (wallet_address)
GROUP BY transfer_date, exchange_label""",
)

_OPENING_SUM = """opening_sum AS (
  SELECT lower(address) AS wallet_address, coalesce(sum(balance), 0) AS opening FROM opening_balances
  WHERE address IS NOT NULL GROUP BY 1
)"""
_DATED_SIDES = """sides AS (
  SELECT from_address AS wallet_address, transfer_date, -coalesce(amount, 0) AS change FROM transfers
  UNION ALL
  SELECT to_address, transfer_date, coalesce(amount, 0) FROM transfers
),
dated AS (SELECT * FROM sides WHERE wallet_address IS NOT NULL AND transfer_date IS NOT NULL),
days AS (SELECT DISTINCT transfer_date FROM transfers WHERE transfer_date IS NOT NULL)"""
_SETTLED = f"settled AS ({UPSERT_TRANSFERS[len('WITH ' + LEDGER_CTES):].strip()})"

EXCHANGE_CONCENTRATION = _q(
    f"""{SUPPLY_CTES},
{_OPENING_SUM},
{_DATED_SIDES},
exchanges AS (SELECT DISTINCT lower(address) AS wallet_address FROM wallet_labels WHERE label ILIKE '%exchange%'),
held AS (
  SELECT y.transfer_date, e.wallet_address,
    coalesce((SELECT opening FROM opening_sum o WHERE o.wallet_address = e.wallet_address), 0)
    + coalesce((SELECT sum(change) FROM dated d WHERE d.wallet_address = e.wallet_address AND d.transfer_date <= y.transfer_date), 0)
    AS balance
  FROM days y CROSS JOIN exchanges e
),
per_day AS (
  SELECT y.transfer_date, count(h.balance) AS n, coalesce(sum(h.balance), 0) AS balance
  FROM days y LEFT JOIN held h ON h.transfer_date = y.transfer_date AND h.balance > 0 GROUP BY 1
),
supply AS (
  SELECT transfer_date, (SELECT initial_supply FROM initial) + coalesce(
    (SELECT sum(daily_net_change) FROM supply_changes s WHERE s.transfer_date <= y.transfer_date), 0) AS supply
  FROM days y
)""",
    """SELECT transfer_date, CAST(n AS BIGINT) AS exchange_wallet_count, CAST(balance AS DECIMAL(38,6)) AS exchange_balance,
  CAST(supply AS DECIMAL(38,6)) AS circulating_supply,
  CASE WHEN supply > 0 THEN CAST(balance AS DOUBLE) / CAST(supply AS DOUBLE) * 100 END AS share_pct
FROM per_day JOIN supply USING (transfer_date)""",
)

STRUCTURED_TRANSFERS = _q(
    f"{LEDGER_CTES},\n{_SETTLED}",
    """SELECT transfer_date, from_address, CAST(count(*) AS BIGINT) AS transfer_count,
  CAST(count(DISTINCT to_address) AS BIGINT) AS receiver_count, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
  max(amount) AS largest_amount,
  coalesce((SELECT list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) FROM wallet_labels
    WHERE lower(address) = from_address), []) AS from_labels
FROM settled
WHERE transfer_type = 'transfer' AND amount < 100000 AND from_address IS NOT NULL AND transfer_date IS NOT NULL
GROUP BY transfer_date, from_address HAVING sum(amount) >= 100000""",
)

ADJUSTED_VOLUME = _q(
    f"""{LEDGER_CTES},
{_SETTLED},
regular AS (SELECT * FROM settled WHERE transfer_type = 'transfer' AND transfer_date IS NOT NULL),
net AS (
  SELECT transfer_date, tx_hash, address, sum(change) AS net FROM (
    SELECT transfer_date, tx_hash, to_address AS address, coalesce(amount, 0) AS change FROM regular
    UNION ALL
    SELECT transfer_date, tx_hash, from_address, -coalesce(amount, 0) FROM regular
  ) GROUP BY ALL
)""",
    """SELECT transfer_date, CAST(count(DISTINCT tx_hash) AS BIGINT) AS transaction_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS gross_volume,
  CAST(coalesce((SELECT sum(net) FROM net n WHERE n.transfer_date = r.transfer_date AND net > 0), 0) AS DECIMAL(38,6)) AS net_volume
FROM regular r GROUP BY transfer_date""",
)

WALLET_RETENTION = _q(
    f"""{LEDGER_CTES},
{_OPENING_SUM},
{_DATED_SIDES},
active AS (SELECT DISTINCT wallet_address, CAST(date_trunc('month', transfer_date) AS DATE) AS active_month FROM dated),
cohorts AS (
  SELECT wallet_address, CASE WHEN wallet_address NOT IN (SELECT wallet_address FROM opening_sum WHERE opening > 0)
    THEN min(active_month) END AS cohort_month
  FROM active GROUP BY wallet_address
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)""",
    """SELECT c.cohort_month, a.active_month, CAST(count(*) AS BIGINT) AS active_wallets,
  CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size, count(*) / any_value(s.cohort_size) * 100 AS retention_pct
FROM active a JOIN cohorts c USING (wallet_address) JOIN sizes s ON s.cohort_month IS NOT DISTINCT FROM c.cohort_month
GROUP BY c.cohort_month, a.active_month""",
)

TIER_FLOWS = _q(
    f"""{LEDGER_CTES},
{_OPENING_SUM},
{_DATED_SIDES},
balances AS (
  SELECT d.wallet_address, d.transfer_date, coalesce(any_value(o.opening), 0) + coalesce(sum(sum(d.change)) OVER (
    PARTITION BY d.wallet_address ORDER BY d.transfer_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance
  FROM dated d LEFT JOIN opening_sum o USING (wallet_address) GROUP BY d.wallet_address, d.transfer_date
),
tiers AS (SELECT wallet_address, transfer_date, {_wallet_tier("balance")} AS tier FROM balances)""",
    """SELECT t.transfer_date, s.tier AS sender_tier, r.tier AS receiver_tier, CAST(count(*) AS BIGINT) AS transfer_count,
  CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38,6)) AS volume, CAST(count(DISTINCT t.from_address) AS BIGINT) AS sender_count,
  CAST(count(DISTINCT t.to_address) AS BIGINT) AS receiver_count
FROM transfers t
LEFT JOIN tiers s ON s.wallet_address = t.from_address AND s.transfer_date = t.transfer_date
LEFT JOIN tiers r ON r.wallet_address = t.to_address AND r.transfer_date = t.transfer_date
WHERE t.transfer_type = 'transfer' AND t.transfer_date IS NOT NULL
GROUP BY ALL""",
)

SUPPLY_AGE = _q(
    f"""{LEDGER_CTES},
{_OPENING_SUM},
{_DATED_SIDES},
balances AS (
  SELECT wallet_address, sum(change) AS balance FROM (
    SELECT wallet_address, change FROM sides WHERE wallet_address IS NOT NULL
    UNION ALL SELECT wallet_address, opening FROM opening_sum
  ) GROUP BY 1 HAVING sum(change) > 0
),
receipts AS (
  SELECT to_address AS wallet_address, transfer_date, coalesce(sum(amount), 0) AS received FROM transfers
  WHERE transfer_date IS NOT NULL GROUP BY 1, 2
),
covered AS (
  SELECT wallet_address, transfer_date, balance, received,
    sum(received) OVER (PARTITION BY wallet_address ORDER BY transfer_date DESC) AS reach
  FROM balances JOIN receipts USING (wallet_address)
),
held AS (
  SELECT wallet_address, transfer_date AS acquired_date, least(received, balance - (reach - received)) AS amount FROM covered
  UNION ALL
  SELECT wallet_address, NULL, balance - coalesce((SELECT sum(received) FROM receipts r WHERE r.wallet_address = b.wallet_address), 0)
  FROM balances b
)""",
    """SELECT acquired_date, CAST(sum(amount) AS DECIMAL(38,6)) AS held_amount, CAST(count(*) AS BIGINT) AS wallet_count,
  CAST(sum(amount) AS DOUBLE) / CAST((SELECT sum(balance) FROM balances) AS DOUBLE) * 100 AS share_pct
FROM held WHERE amount > 0 GROUP BY acquired_date""",
)


def _chart(name: str, source: str, value: str, series: str = "''") -> str:
    return (
        f"SELECT '{name}' AS chart, {series} AS series, CAST(row_number() OVER (PARTITION BY {series} ORDER BY transfer_date) AS INTEGER)"
        f" AS position, transfer_date, CAST({value} AS DOUBLE) AS value FROM {source} WHERE transfer_date IS NOT NULL AND {value} IS NOT NULL"
    )


def _headline(name: str, columns: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}', '{c}', 1, NULL, CAST({c} AS DOUBLE) FROM {name}_row" for c in columns.split()
    )


def _body(statement: str, ctes: str) -> str:
    return statement[len(f"WITH {ctes}") :].strip()


DASHBOARD_DATA = _q(
    f"""{COMPLIANCE_CTES},
daily_large AS ({_body(DAILY_LARGE_ACTIVITY, COMPLIANCE_CTES)}),
tier_large AS ({_body(DAILY_LARGE_BY_TIER, COMPLIANCE_CTES)}),
supply_kpis_row AS ({_body(SUPPLY_KPIS, WALLET_CTES)}),
concentration_kpis_row AS ({_body(CONCENTRATION_KPIS, WALLET_CTES)}),
health_kpis_row AS ({_body(HEALTH_KPIS, COMPLIANCE_CTES)})""",
    "\nUNION ALL\n".join(
        (
            _chart("running_total_supply", "daily_supply_metrics", "running_total_supply"),
            _chart("supply_growth_wow_pct", "daily_supply_metrics", "supply_growth_wow_pct"),
            _chart(
                "daily_net_change",
                "daily_supply_metrics",
                "daily_net_change",
                "CASE WHEN daily_net_change >= 0 THEN 'Positive' ELSE 'Negative' END",
            ),
            _chart("regular_volume", "daily_transfer_metrics", "regular_volume"),
            _chart("total_tx_count", "daily_transfer_metrics", "total_tx_count"),
            _chart("large_tx_count", "daily_large", "tx_count"),
            _chart("large_tx_by_tier", "tier_large", "tx_count", "size_tier"),
            _headline(
                "supply_kpis",
                "current_supply growth_wow_pct rolling_7d_avg_net_change active_holders weekly_minted weekly_burned"
                " avg_7d_minted avg_7d_burned",
            ),
            _headline("concentration_kpis", "holder_count total_supply top10_share top50_share gini hhi"),
            _headline(
                "health_kpis", "gt_100k gt_1m gt_10m avg_transfer_size velocity unique_senders unique_receivers"
            ),
        )
    ),
)

ACTIVE_WALLETS = _q(
    f"""{LEDGER_CTES},
{_DATED_SIDES},
ledger_days AS (SELECT DISTINCT transfer_date FROM transfers WHERE transfer_date IS NOT NULL)""",
    """SELECT d.transfer_date,
  CAST(count(DISTINCT s.wallet_address) FILTER (WHERE s.transfer_date = d.transfer_date) AS BIGINT) AS active_1d,
  CAST(count(DISTINCT s.wallet_address) FILTER (WHERE s.transfer_date > d.transfer_date - 7) AS BIGINT) AS active_7d,
  CAST(count(DISTINCT s.wallet_address) AS BIGINT) AS active_30d
FROM ledger_days d LEFT JOIN dated s ON s.transfer_date BETWEEN d.transfer_date - 29 AND d.transfer_date GROUP BY d.transfer_date""",
)

WALLET_SESSIONS = _q(
    f"""{LEDGER_CTES},
{_SETTLED},
sides AS (
  SELECT from_address AS wallet_address, block_timestamp, coalesce(amount, 0) AS sent, CASE WHEN to_address = from_address THEN coalesce(amount, 0) ELSE 0 END AS received FROM settled
  UNION ALL
  SELECT to_address, block_timestamp, 0, coalesce(amount, 0) FROM settled WHERE to_address IS DISTINCT FROM from_address
),
marked AS (
  SELECT *, CASE WHEN block_timestamp - lag(block_timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM sides WHERE wallet_address IS NOT NULL WINDOW w AS (PARTITION BY wallet_address ORDER BY block_timestamp)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY wallet_address ORDER BY block_timestamp) AS nth FROM marked)""",
    """SELECT wallet_address, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
  CAST(count(*) AS BIGINT) AS transfer_count, CAST(sum(sent) AS DECIMAL(38,6)) AS sent_amount, CAST(sum(received) AS DECIMAL(38,6)) AS received_amount
FROM numbered GROUP BY wallet_address, nth""",
)

WALLET_TIER_HISTORY = (
    WALLET_DAILY_BALANCES.replace("\nSELECT d.wallet_address,", ",\nbalances AS (SELECT d.wallet_address,", 1)
    + f"""),
states AS (
  SELECT wallet_address, transfer_date AS valid_from, {_wallet_tier("end_of_day_balance")} AS wallet_tier FROM balances
  UNION ALL
  SELECT w.wallet_address, NULL, {_wallet_tier("coalesce(o.opening, 0)")}
  FROM (SELECT wallet_address FROM opening_sum UNION SELECT wallet_address FROM balances) w LEFT JOIN opening_sum o USING (wallet_address)
),
changes AS (
  SELECT * FROM states QUALIFY wallet_tier IS DISTINCT FROM lag(wallet_tier) OVER (PARTITION BY wallet_address ORDER BY valid_from NULLS FIRST)
)
SELECT wallet_address, wallet_tier, valid_from, lead(valid_from) OVER (PARTITION BY wallet_address ORDER BY valid_from NULLS FIRST) AS valid_to
FROM changes"""
)

UNUSUAL_DAYS = _q(
    f"""{COMPLIANCE_CTES},
large AS (SELECT transfer_date, count(*) AS tx_count, sum(amount) AS total_volume FROM large_transactions GROUP BY 1),
series AS (
  SELECT 'minted' AS series, transfer_date, CAST(daily_minted_amount AS DOUBLE) AS value FROM supply_changes
  UNION ALL SELECT 'burned', transfer_date, CAST(daily_burned_amount AS DOUBLE) FROM supply_changes
  UNION ALL SELECT 'large_count', transfer_date, CAST(tx_count AS DOUBLE) FROM large
  UNION ALL SELECT 'large_volume', transfer_date, CAST(total_volume AS DOUBLE) FROM large
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY transfer_date) AS nth FROM series),
pairs AS (
  SELECT a.series, a.nth, b.value FROM numbered a JOIN numbered b ON a.series = b.series AND b.nth BETWEEN a.nth - 28 AND a.nth - 1 WHERE a.nth > 7
),
levels AS (SELECT series, nth, median(value) AS typical FROM pairs GROUP BY ALL),
spreads AS (SELECT series, nth, any_value(typical) AS typical, median(abs(value - typical)) AS spread FROM pairs JOIN levels USING (series, nth) GROUP BY ALL)""",
    """SELECT series, transfer_date, value, typical, spread, coalesce(abs(value - typical) > 5 * spread, false) AS is_unusual
FROM numbered LEFT JOIN spreads USING (series, nth)""",
)

REFERENCE_SQL: dict[str, str] = {
    "decode_transfer_logs": DECODE_TRANSFER_LOGS,
    "filter_transfer_logs": FILTER_TRANSFER_LOGS,
    "ingest_transfer_logs": INGEST_TRANSFER_LOGS,
    "stage_transfers": STAGE_TRANSFERS,
    "land_raw_log_batches": LAND_RAW_LOG_BATCHES,
    "ledger_summary": LEDGER_SUMMARY,
    "stack_transfer_addresses": STACK_TRANSFER_ADDRESSES,
    "upsert_transfers": UPSERT_TRANSFERS,
    "quarantine_malformed_logs": QUARANTINE_MALFORMED_LOGS,
    "load_transfers_table": LOAD_TRANSFERS_TABLE,
    "build_ledger_models": BUILD_LEDGER_MODELS,
    "supply_changes": SUPPLY_CHANGES,
    "daily_supply_metrics": DAILY_SUPPLY_METRICS,
    "supply_growth_series": SUPPLY_GROWTH_SERIES,
    "net_change_direction": NET_CHANGE_DIRECTION,
    "trailing_supply": TRAILING_SUPPLY,
    "supply_kpis": SUPPLY_KPIS,
    "supply_reconciliation": SUPPLY_RECONCILIATION,
    "daily_transfer_summary": DAILY_TRANSFER_SUMMARY,
    "daily_transfer_metrics": DAILY_TRANSFER_METRICS,
    "trailing_activity": TRAILING_ACTIVITY,
    "wallet_activity": WALLET_ACTIVITY,
    "dim_wallets": DIM_WALLETS,
    "wallet_concentration": WALLET_CONCENTRATION,
    "tier_distribution": TIER_DISTRIBUTION,
    "top_wallets": TOP_WALLETS,
    "top_holders": TOP_HOLDERS,
    "concentration_kpis": CONCENTRATION_KPIS,
    "wallet_daily_balances": WALLET_DAILY_BALANCES,
    "daily_holder_concentration": DAILY_HOLDER_CONCENTRATION,
    "large_transactions": LARGE_TRANSACTIONS,
    "threshold_counts": THRESHOLD_COUNTS,
    "daily_large_activity": DAILY_LARGE_ACTIVITY,
    "daily_large_by_tier": DAILY_LARGE_BY_TIER,
    "top_transfers": TOP_TRANSFERS,
    "health_kpis": HEALTH_KPIS,
    "check_unique_transfer_id": CHECK_UNIQUE_TRANSFER_ID,
    "check_not_null_transfers": CHECK_NOT_NULL_TRANSFERS,
    "check_transfer_type_values": CHECK_TRANSFER_TYPE_VALUES,
    "check_non_negative_amounts": CHECK_NON_NEGATIVE_AMOUNTS,
    "check_mint_source": CHECK_MINT_SOURCE,
    "check_burn_target": CHECK_BURN_TARGET,
    "check_not_mint_and_burn": CHECK_NOT_MINT_AND_BURN,
    "check_address_format": CHECK_ADDRESS_FORMAT,
    "check_tx_hash_format": CHECK_TX_HASH_FORMAT,
    "check_unique_wallets": CHECK_UNIQUE_WALLETS,
    "chunk_block_ranges": CHUNK_BLOCK_RANGES,
    "resolve_date_blocks": RESOLVE_DATE_BLOCKS,
    "split_dense_ranges": SPLIT_DENSE_RANGES,
    "quality_report": QUALITY_REPORT,
    "stream_wallet_balances": STREAM_WALLET_BALANCES,
    "hourly_transfer_activity": HOURLY_TRANSFER_ACTIVITY,
    "holder_churn": HOLDER_CHURN,
    "large_transfer_counterparties": LARGE_TRANSFER_COUNTERPARTIES,
    "exchange_net_flows": EXCHANGE_NET_FLOWS,
    "exchange_concentration": EXCHANGE_CONCENTRATION,
    "structured_transfers": STRUCTURED_TRANSFERS,
    "adjusted_volume": ADJUSTED_VOLUME,
    "wallet_retention": WALLET_RETENTION,
    "tier_flows": TIER_FLOWS,
    "supply_age": SUPPLY_AGE,
    "dashboard_data": DASHBOARD_DATA,
    "active_wallets": ACTIVE_WALLETS,
    "wallet_sessions": WALLET_SESSIONS,
    "wallet_tier_history": WALLET_TIER_HISTORY,
    "unusual_days": UNUSUAL_DAYS,
    "stream_stage_transfers": STAGE_TRANSFERS,
    "stream_restart_from_checkpoint": STAGE_TRANSFERS,
    "stream_large_transactions": LARGE_TRANSACTIONS,
    "stream_daily_transfer_summary": DAILY_TRANSFER_SUMMARY,
    "stream_supply_changes": SUPPLY_CHANGES,
}
