"""Common table expressions (CTEs) shared by the SQL queries, in the DuckDB dialect."""

END = "'#END#'"

PURCHASES = """purchases AS (
    SELECT * FROM translog WHERE transtype = '-1' AND NOT starts_with(itemid, '__'))"""

REWARDS = "rewards AS (SELECT state, reward FROM item_rewards WHERE isfinite(reward))"

NO_REWARDS = "rewards AS (SELECT '' AS state, 0e0 AS reward WHERE false)"

REQUESTS = "requests AS (SELECT DISTINCT * FROM slate_requests)"

OFFERS = "offers AS (SELECT DISTINCT * FROM served_offers)"

# Join condition that matches `offers` to the `purchases` rows that count as conversions.
CONVERSION_CONDITION = """purchases.transactid = offers.transactid AND itemid = item
    AND ts BETWEEN shown_at AND shown_at + INTERVAL 30 MINUTE"""


def counts(
    source: str = "purchases", by: str = "", order: str = "seq", end: str = "NULL"
) -> str:
    """Build the ``moves`` and ``counts`` CTEs. ``by`` is empty or a column name plus a comma."""
    return f"""moves AS (
        SELECT {by} transactid, itemid AS antecedent,
            lead(itemid, 1, {end}) OVER (PARTITION BY {by} transactid ORDER BY {order}, itemid)
                AS consequent
        FROM {source} QUALIFY antecedent <> consequent),
    counts AS (SELECT {by} antecedent, consequent, count(*) AS frequency FROM moves GROUP BY ALL)"""


def stored(condition: str = "frequency > 0") -> str:
    """Build the ``stored`` CTE: ``past_counts`` filtered by ``condition`` and summed per pair."""
    return f"""stored AS (
        SELECT antecedent, consequent, sum(frequency)::BIGINT AS frequency
        FROM past_counts WHERE consequent IS NOT NULL AND {condition} GROUP BY ALL)"""


def shares_cte(source: str = "counts", by: str = "") -> str:
    """Build the ``shares`` CTE, which adds each pair's transition probability to ``source``."""
    return f"""shares AS (
        SELECT *, frequency::DOUBLE
            / nullif(sum(frequency) OVER (PARTITION BY {by} antecedent), 0)::DOUBLE AS probability
        FROM {source})"""


def values(
    depth: int, discount: float = 0.5, default_reward: float = 1, by: str = ""
) -> str:
    """Build the value iteration CTEs ``q1`` to ``q<depth>`` from ``shares`` and ``rewards``.

    The final iteration is exposed as ``model``.
    """
    group_join_condition = (
        f"AND e.{by[:-1]} IS NOT DISTINCT FROM b.{by[:-1]}" if by else ""
    )
    iteration_ctes = "".join(
        f"""q{n} AS MATERIALIZED (
            SELECT e.*, gain + {discount}::DOUBLE * coalesce(best, 0) AS value
            FROM edges e LEFT JOIN (
                SELECT {by} premise, max(value) AS best FROM q{n - 1} GROUP BY ALL
            ) b ON b.premise = e.conclusion {group_join_condition}),"""
        for n in range(2, depth + 1)
    )
    return f"""edges AS MATERIALIZED (
        SELECT shares.*, antecedent AS premise, consequent AS conclusion,
            coalesce(reward, {default_reward}) AS earns, probability * earns AS gain
        FROM shares LEFT JOIN rewards ON state = consequent),
    q1 AS (SELECT *, gain AS value FROM edges), {iteration_ctes}
    model AS (SELECT {by} premise, conclusion, value FROM q{depth})"""


def ranked_cte(source: str = "model_actions") -> str:
    """Build the ``ranked`` CTE, which ranks a model's finite-valued rows within each premise."""
    return f"""ranked AS (
        SELECT premise,
            row_number() OVER (PARTITION BY premise ORDER BY value DESC, conclusion)::INT AS rank,
            conclusion, value
        FROM {source} WHERE isfinite(value))"""


def _file_lines_cte(source: str, separator: str, escape: str) -> str:
    """Build the ``file_lines`` CTE: non-blank lines with parsed ``fields`` and file ``header``."""
    quoted_field_pattern = r'"(?:[^"\\]|\\.)*"' if escape == "\\" else '"(?:[^"]|"")*"'
    return f"""file_lines AS (
        SELECT *, first(fields) OVER file AS header, row_number() OVER file - 1 AS record_no
        FROM (
            SELECT *, [
                nullif(if(starts_with(f, '"'), replace(f[2:-2], '{escape}"', '"'), f), '')
                FOR f IN regexp_extract_all(
                    line || '{separator}', '({quoted_field_pattern}|[^{separator}]*)[{separator}]', 1)
            ] AS fields
            FROM {source} WHERE trim(line, ' ') <> '')
        WINDOW file AS (PARTITION BY file_name ORDER BY line_no))"""


def log_files_cte(folder: str = "import", separator: str = "|") -> str:
    """Build the ``file_lines`` CTE for the log files in ``folder``, excluding subfolders."""
    return _file_lines_cte(
        f"(FROM log_lines WHERE folder = '{folder}')", separator, "\\"
    )


RELEASE = rf"""{_file_lines_cte("model_lines", ",", '"')},
    records AS (
        SELECT file_name,
            fields[list_position(header, 'premise')] AS premise,
            fields[list_position(header, 'conclusion')] AS conclusion,
            fields[list_position(header, 'value')] AS spelt,
            if(regexp_full_match(spelt, '[-+.0-9eE ]+') AND isfinite(try_cast(spelt AS DOUBLE)),
                try_cast(spelt AS DOUBLE), NULL) AS value,
            CASE WHEN premise IS NULL OR conclusion IS NULL OR spelt IS NULL THEN 'missing_field'
                WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS status
        FROM file_lines WHERE record_no > 0),
    released AS (SELECT premise, conclusion, value FROM records WHERE status = 'ok')"""

# The model that the training job fits on the full log.
LOG_MODEL = f"{PURCHASES}, {counts()}, {shares_cte()}, {NO_REWARDS}, {values(4)}"

# Transition probabilities from the stored counts, plus item rewards.
STORED_SHARES = f"{stored()}, {shares_cte('stored')}, {REWARDS}"

# Train/test split by delivery date: training probabilities in `shares`, test counts in `tests`.
SPLIT_LOG = f"""{PURCHASES},
    sided AS (SELECT *, delivered_on >= DATE '2025-03-10' AS is_test FROM purchases),
    {counts("sided", by="is_test,")},
    tests AS (SELECT * FROM counts WHERE is_test),
    {shares_cte("(FROM counts WHERE NOT is_test)")}"""
